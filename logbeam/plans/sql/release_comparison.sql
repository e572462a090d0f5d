WITH near AS (
  SELECT *, "timestamp" >= TIMESTAMPTZ '2026-11-16 00:00:00+00' AS later FROM silver_rows
  WHERE "timestamp" >= TIMESTAMPTZ '2026-11-09 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-11-23 00:00:00+00'
), e AS (
  SELECT endpoint, count(*) FILTER (NOT later) AS b, count(*) FILTER (later) AS a,
         quantile_cont(response_time_ms, 0.95) FILTER (NOT later) AS pb,
         quantile_cont(response_time_ms, 0.95) FILTER (later) AS pa,
         count(*) FILTER (NOT later AND status_category = 'SERVER_ERROR') AS eb,
         count(*) FILTER (later AND status_category = 'SERVER_ERROR') AS ea
  FROM near GROUP BY endpoint
)
SELECT endpoint, b AS requests_before, a AS requests_after, pb AS p95_before, pa AS p95_after,
       CASE WHEN pb > 0 THEN pa / pb END AS p95_ratio,
       CASE WHEN b > 0 THEN 100.0 * eb / b END AS error_rate_before,
       CASE WHEN a > 0 THEN 100.0 * ea / a END AS error_rate_after
FROM e

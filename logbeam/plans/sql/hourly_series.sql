WITH grid AS (
  SELECT generate_series AS hs FROM generate_series(TIMESTAMP '2026-11-01 00:00:00', TIMESTAMP '2026-11-30 23:00:00', INTERVAL 1 HOUR)
), agg AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hs, count(*)::BIGINT AS total_requests,
         count_if(status_category = 'SERVER_ERROR')::BIGINT AS server_errors, avg(response_time_ms) AS avg_response_time,
         sum(bytes_sent)::BIGINT AS total_bytes_sent
  FROM silver_rows
  WHERE "timestamp" >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  GROUP BY hs
)
SELECT grid.hs AT TIME ZONE 'UTC' AS hour_start, coalesce(total_requests, 0)::BIGINT AS total_requests,
       coalesce(server_errors, 0)::BIGINT AS server_errors, avg_response_time,
       coalesce(total_bytes_sent, 0)::BIGINT AS total_bytes_sent
FROM grid LEFT JOIN agg ON grid.hs = agg.hs

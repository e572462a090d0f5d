WITH t AS (
  SELECT ip_address, "timestamp" AS ts, endpoint,
         lag("timestamp") OVER (PARTITION BY ip_address ORDER BY "timestamp") AS prev
  FROM silver_rows
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip_address ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
)
SELECT ip_address, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS request_count,
       count(DISTINCT endpoint)::BIGINT AS distinct_endpoints,
       ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000)::BIGINT AS duration_seconds
FROM s GROUP BY ip_address, sid

-- The most requests of each address within any 60 seconds; requests delivered twice count once.
WITH sent AS (SELECT DISTINCT * EXCLUDE (received_at) FROM silver_rows),
spans AS (
  SELECT ip_address, "timestamp" AS t, count(*) OVER (
    PARTITION BY ip_address ORDER BY "timestamp"
    RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS within
  FROM sent
)
SELECT ip_address, max(within)::BIGINT AS peak_requests,
       min(t) FILTER (WHERE within = most) AS peak_start, count(*)::BIGINT AS total_requests
FROM (SELECT *, max(within) OVER (PARTITION BY ip_address) AS most FROM spans) GROUP BY ip_address

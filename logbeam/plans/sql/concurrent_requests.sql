-- Requests in progress at the same moment; each hour is judged at its start and wherever a request begins.
WITH r AS (
  SELECT DISTINCT log_id, ip_address, epoch_us("timestamp") AS s, endpoint, status_code, response_time_ms, user_agent, country, bytes_sent
  FROM silver_rows
  WHERE response_time_ms > 0 AND NOT ("timestamp" > received_at OR "timestamp" < received_at - INTERVAL 4 DAYS)
), p AS (
  SELECT h, s, greatest(s, h) AS b, least(s + response_time_ms::BIGINT * 1000, h + 3600000000) AS e
  FROM (SELECT *, unnest(range(s // 3600000000, (s + response_time_ms::BIGINT * 1000 - 1) // 3600000000 + 1)) * 3600000000 AS h FROM r)
), c AS (
  SELECT h, moment, sum(sum(d)) OVER (PARTITION BY h ORDER BY moment) AS level
  FROM (SELECT h, b AS moment, 1 AS d FROM p UNION ALL SELECT h, e, -1 FROM p) GROUP BY h, moment
), k AS (
  SELECT h, level, moment FROM c QUALIFY row_number() OVER (PARTITION BY h ORDER BY level DESC, moment) = 1
)
SELECT to_timestamp(h // 1000000) AS hour_start, level::BIGINT AS peak_requests,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(moment) AS peak_at,
       count(*) FILTER (s >= h)::BIGINT AS started_requests, (sum(e - b) / 3600000000)::DOUBLE AS avg_requests
FROM p JOIN k USING (h) GROUP BY h, level, moment

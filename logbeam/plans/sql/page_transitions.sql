-- Endpoint after endpoint within visits split by 30 idle minutes; repeated deliveries count once.
WITH once AS (
  SELECT log_id, ip_address, "timestamp" AS ts, endpoint, min(received_at) AS arrived
  FROM silver_rows
  GROUP BY log_id, ip_address, "timestamp", endpoint, status_code, response_time_ms, user_agent, country, bytes_sent
), t AS (
  SELECT endpoint AS from_endpoint, lead(endpoint) OVER w AS to_endpoint, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS micros
  FROM once WINDOW w AS (PARTITION BY ip_address ORDER BY ts, arrived, log_id, endpoint)
), c AS (
  SELECT from_endpoint, to_endpoint, count(*)::BIGINT AS transition_count, avg(micros) / 1e6 AS avg_seconds
  FROM t WHERE micros <= 1800000000 GROUP BY ALL
)
SELECT from_endpoint, to_endpoint, transition_count,
       100.0::DOUBLE * transition_count / sum(transition_count) OVER (PARTITION BY from_endpoint) AS share_pct, avg_seconds
FROM c

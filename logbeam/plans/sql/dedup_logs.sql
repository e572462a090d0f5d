-- First arrival per log_id; rows arriving at the same instant are ordered by the
-- remaining columns in table order (NULL first), the tie-break the Spark plan uses.
SELECT log_id, ip_address, "timestamp", endpoint, status_code, response_time_ms, user_agent, country, bytes_sent, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY log_id
    ORDER BY received_at NULLS FIRST, ip_address NULLS FIRST, "timestamp" NULLS FIRST, endpoint NULLS FIRST,
             status_code NULLS FIRST, response_time_ms NULLS FIRST, user_agent NULLS FIRST, country NULLS FIRST,
             bytes_sent NULLS FIRST) AS rn
  FROM request_log
)
WHERE rn = 1

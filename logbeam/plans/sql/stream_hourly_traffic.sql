WITH kept AS (
  SELECT * FROM silver_rows
  WHERE "timestamp" <= received_at AND epoch_us("timestamp") >= epoch_us(received_at) - 345600000000
)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*)::BIGINT AS total_requests, count_if(status_category = 'SERVER_ERROR')::BIGINT AS server_errors,
       avg(response_time_ms) AS avg_response_time
FROM kept GROUP BY 1, 2

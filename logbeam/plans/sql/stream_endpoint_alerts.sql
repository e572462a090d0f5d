WITH kept AS (
  SELECT * FROM silver_rows
  WHERE "timestamp" <= received_at AND epoch_us("timestamp") >= epoch_us(received_at) - 345600000000
)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, endpoint,
       count(*)::BIGINT AS request_count, count_if(status_category = 'SERVER_ERROR')::BIGINT AS server_errors,
       count_if(status_category = 'SERVER_ERROR')::DOUBLE * 100 / count(*) AS error_rate
FROM kept GROUP BY 1, 2
HAVING count(*) >= 20 AND count_if(status_category = 'SERVER_ERROR')::DOUBLE * 100 / count(*) > 5

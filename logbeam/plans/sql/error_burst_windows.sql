WITH h AS (
  SELECT endpoint, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hr, count(*) AS requests,
         count_if(status_category = 'SERVER_ERROR') AS server_errors,
         count_if(status_category = 'SERVER_ERROR')::DOUBLE * 100 / count(*) AS error_rate
  FROM silver_rows GROUP BY endpoint, hr
), f AS (
  SELECT *, epoch_us(hr) // 3600000000 - row_number() OVER (PARTITION BY endpoint ORDER BY hr) AS run
  FROM h WHERE requests >= 5 AND error_rate > 5
)
SELECT endpoint, min(hr) AT TIME ZONE 'UTC' AS burst_start, (max(hr) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS burst_end,
       count(*)::BIGINT AS failing_hours, sum(requests)::BIGINT AS requests, sum(server_errors)::BIGINT AS server_errors,
       max(error_rate) AS peak_error_rate
FROM f GROUP BY endpoint, run

WITH el AS (
  SELECT endpoint, endpoint_type, count(*)::BIGINT AS request_count, avg(response_time_ms) AS avg_response_time,
         quantile_cont(response_time_ms, 0.95)::DOUBLE AS p95_response_time,
         count_if(status_category = 'SERVER_ERROR')::BIGINT AS server_errors,
         count_if(status_category = 'SERVER_ERROR')::DOUBLE * 100 / count(*) AS error_rate
  FROM silver_rows GROUP BY endpoint, endpoint_type
), b AS (SELECT avg(avg_response_time) AS m, stddev_samp(avg_response_time) AS s FROM el)
SELECT endpoint, endpoint_type, request_count,
       round(avg_response_time::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_response_time,
       round(p95_response_time::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS p95_response_time,
       ((server_errors * 20000 + request_count) // (2 * request_count))::DOUBLE / 100 AS error_rate,
       CASE WHEN coalesce(avg_response_time > m + 3 * s, false) THEN 'SLOW' ELSE 'HIGH_ERROR' END AS anomaly_type
FROM el, b
WHERE coalesce(avg_response_time > m + 3 * s, false) OR error_rate > 5

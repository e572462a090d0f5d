SELECT endpoint, endpoint_type, count(*)::BIGINT AS request_count, avg(response_time_ms) AS avg_response_time,
       quantile_cont(response_time_ms, 0.95)::DOUBLE AS p95_response_time,
       count_if(status_category = 'SERVER_ERROR')::DOUBLE * 100 / count(*) AS error_rate
FROM silver_rows GROUP BY endpoint, endpoint_type

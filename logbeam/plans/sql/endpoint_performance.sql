SELECT endpoint, endpoint_type, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(performance_class = 'SLOW')::DOUBLE * 100 / count(*) AS slow_request_pct,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / count(*) AS success_rate
FROM silver_rows GROUP BY endpoint, endpoint_type

SELECT hour_of_day, endpoint_type, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / count(*) AS success_rate,
       sum(bytes_sent)::BIGINT AS total_bytes_sent
FROM silver_rows GROUP BY hour_of_day, endpoint_type

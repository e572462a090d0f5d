SELECT endpoint, endpoint_type, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'success')::DOUBLE * 100 / count(*) AS success_rate
FROM basic_rows GROUP BY endpoint, endpoint_type

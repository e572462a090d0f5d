SELECT endpoint_type, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(response_time_ms > 2000)::DOUBLE * 100 / count(*) AS slow_request_percentage
FROM basic_rows GROUP BY endpoint_type

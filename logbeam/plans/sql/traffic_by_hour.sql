SELECT hour_of_day, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'server_error')::BIGINT AS error_count
FROM basic_rows GROUP BY hour_of_day

SELECT avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'server_error')::DOUBLE / nullif(count(*), 0) AS avg_error_rate
FROM basic_rows

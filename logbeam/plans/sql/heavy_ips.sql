SELECT ip_address, count(*)::BIGINT AS request_count,
       count_if(status_category = 'client_error')::BIGINT AS error_attempts
FROM basic_rows GROUP BY ip_address HAVING count(*) > 50

SELECT ip_address, count(*)::BIGINT AS request_count,
       count_if(status_category IN ('CLIENT_ERROR', 'SERVER_ERROR'))::BIGINT AS error_count,
       avg(response_time_ms) AS avg_response_time
FROM silver_rows GROUP BY ip_address HAVING count(*) > 100
ORDER BY request_count DESC, ip_address ASC NULLS FIRST LIMIT 10

SELECT country, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       sum(bytes_sent)::BIGINT AS total_bandwidth_bytes,
       count_if(is_bot)::DOUBLE * 100 / count(*) AS bot_percentage,
       sum(bytes_sent)::BIGINT::DOUBLE / 1048576 AS bandwidth_mb
FROM silver_rows GROUP BY country

SELECT country, hour_of_day, count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / count(*) AS success_rate,
       count_if(is_bot)::DOUBLE * 100 / count(*) AS bot_percentage
FROM silver_rows GROUP BY country, hour_of_day

SELECT day_of_week, count(*)::BIGINT AS total_requests, count(DISTINCT "date")::BIGINT AS days_observed,
       count(*)::DOUBLE / count(DISTINCT "date") AS requests_per_day, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / count(*) AS success_rate
FROM silver_rows GROUP BY day_of_week

SELECT "date", count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / count(*) AS success_rate
FROM silver_rows GROUP BY "date"

SELECT "date", endpoint_type, count(*)::BIGINT AS total_requests,
       count(*)::DOUBLE * 100 / sum(count(*)) OVER (PARTITION BY "date") AS share_of_day_pct,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / count(*) AS success_rate,
       avg(response_time_ms) AS avg_response_time, sum(bytes_sent)::BIGINT AS total_bytes_sent
FROM silver_rows GROUP BY "date", endpoint_type

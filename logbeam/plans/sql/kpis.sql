SELECT count(*)::BIGINT AS total_requests, avg(response_time_ms) AS avg_response_time,
       count_if(status_category = 'SUCCESS')::DOUBLE * 100 / nullif(count(*), 0) AS overall_success_rate,
       count_if(is_bot)::DOUBLE * 100 / nullif(count(*), 0) AS bot_traffic_pct,
       sum(bytes_sent)::BIGINT AS total_bandwidth_bytes,
       sum(bytes_sent)::BIGINT::DOUBLE / 1073741824 AS total_bandwidth_gb
FROM silver_rows

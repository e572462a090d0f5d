SELECT 'bronze' AS output_name, (SELECT count(*) FROM request_log)::BIGINT AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver_rows)::BIGINT
UNION ALL SELECT * FROM ({{gold_refresh_job}})
UNION ALL SELECT 'status_distribution', (SELECT count(*) FROM ({{status_distribution}}))::BIGINT
UNION ALL SELECT 'kpis', 1::BIGINT
UNION ALL SELECT 'top_ips', (SELECT count(*) FROM ({{top_ips}}))::BIGINT
UNION ALL SELECT 'daily_trends', (SELECT count(*) FROM ({{daily_trends}}))::BIGINT

SELECT 'traffic_by_hour' AS output_name, (SELECT count(*) FROM ({{traffic_by_hour}}))::BIGINT AS row_count
UNION ALL SELECT 'endpoint_stats', (SELECT count(*) FROM ({{endpoint_stats}}))::BIGINT
UNION ALL SELECT 'top_ips', (SELECT count(*) FROM ({{heavy_ips}}))::BIGINT
UNION ALL SELECT 'performance_by_type', (SELECT count(*) FROM ({{performance_by_type}}))::BIGINT
UNION ALL SELECT 'anomalies', (SELECT count(*) FROM ({{anomalies_ratio}}))::BIGINT
UNION ALL SELECT 'processed_data', (SELECT count(*) FROM basic_rows)::BIGINT

SELECT 'traffic_by_hour' AS output_name, (SELECT count(*) FROM ({{traffic_by_hour_and_type}}))::BIGINT AS row_count
UNION ALL SELECT 'endpoint_performance', (SELECT count(*) FROM ({{endpoint_performance}}))::BIGINT
UNION ALL SELECT 'geo_analysis', (SELECT count(DISTINCT nullif(country, '')) + max(CASE WHEN nullif(country, '') IS NULL THEN 1 ELSE 0 END) FROM silver_rows)::BIGINT
UNION ALL SELECT 'anomalies', (SELECT count(*) FROM ({{anomalies_sigma}}))::BIGINT

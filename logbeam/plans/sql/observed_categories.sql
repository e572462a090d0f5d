SELECT column_name, value, count(*)::BIGINT AS row_count FROM (
  SELECT 'endpoint_type' AS column_name, endpoint_type AS value FROM silver_rows
  UNION ALL SELECT 'status_category', status_category FROM silver_rows
  UNION ALL SELECT 'performance_class', performance_class FROM silver_rows
  UNION ALL SELECT 'is_bot', CASE WHEN is_bot THEN 'true' ELSE 'false' END FROM silver_rows
) GROUP BY column_name, value

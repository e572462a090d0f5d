SELECT *, CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp' WHEN ip_address IS NULL THEN 'missing_ip_address'
               ELSE 'missing_endpoint' END AS reason
FROM request_log WHERE "timestamp" IS NULL OR ip_address IS NULL OR endpoint IS NULL

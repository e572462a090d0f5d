-- Complete rows of all three collectors in one layout.
WITH t AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS "timestamp")
  FROM request_log_text
), u AS (
  SELECT 'log' AS collector, log_id, ip_address, "timestamp", endpoint, status_code, response_time_ms, user_agent, country, bytes_sent
  FROM request_log
  UNION ALL
  SELECT 'text', NULL, ip_address, "timestamp", endpoint, status_code, response_time_ms, user_agent, NULL, NULL FROM t
  UNION ALL
  SELECT 'json', log_id, ip_address, "timestamp", endpoint, status_code, response_time_ms, user_agent, country, bytes_sent
  FROM ({{json_ingest_job}})
)
SELECT u.* REPLACE (nullif(country, '') AS country),
       hour("timestamp" AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
       (dayofweek("timestamp" AT TIME ZONE 'UTC') + 1)::INTEGER AS day_of_week,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS "date",
       coalesce(contains(user_agent, 'Bot'), false) AS is_bot,
       CASE WHEN starts_with(endpoint, '/api/') THEN 'API' WHEN starts_with(endpoint, '/admin') THEN 'ADMIN' ELSE 'WEB' END AS endpoint_type,
       CASE WHEN status_code < 300 THEN 'SUCCESS' WHEN status_code < 400 THEN 'REDIRECT'
            WHEN status_code < 500 THEN 'CLIENT_ERROR' ELSE 'SERVER_ERROR' END AS status_category,
       CASE WHEN response_time_ms < 500 THEN 'FAST' WHEN response_time_ms < 2000 THEN 'NORMAL' ELSE 'SLOW' END AS performance_class
FROM u WHERE "timestamp" IS NOT NULL AND ip_address IS NOT NULL AND endpoint IS NOT NULL

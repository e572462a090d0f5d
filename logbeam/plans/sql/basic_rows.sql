-- Cleaned basic-profile rows: strict yyyy-MM-dd HH:mm:ss text time read as UTC.
SELECT p.* EXCLUDE (_t),
       p._t AT TIME ZONE 'UTC' AS timestamp_parsed,
       coalesce(contains(p.user_agent, 'Bot'), false) AS is_bot,
       CASE WHEN contains(p.endpoint, '/api/') THEN 'API' ELSE 'WEB' END AS endpoint_type,
       CASE WHEN p.status_code < 300 THEN 'success' WHEN p.status_code < 400 THEN 'redirect'
            WHEN p.status_code < 500 THEN 'client_error' ELSE 'server_error' END AS status_category,
       hour(p._t)::INTEGER AS hour_of_day,
       (dayofweek(p._t) + 1)::INTEGER AS day_of_week
FROM (
  SELECT t.*,
         CASE WHEN regexp_full_match(t."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(t."timestamp", '%Y-%m-%d %H:%M:%S') END AS _t
  FROM request_log_text t
) p
WHERE p._t IS NOT NULL

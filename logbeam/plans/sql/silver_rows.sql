-- Cleaned extended-profile rows (without processed_at, which is a per-run value).
SELECT r.*,
       hour(r."timestamp" AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
       (dayofweek(r."timestamp" AT TIME ZONE 'UTC') + 1)::INTEGER AS day_of_week,
       CAST(r."timestamp" AT TIME ZONE 'UTC' AS DATE) AS "date",
       coalesce(contains(r.user_agent, 'Bot'), false) AS is_bot,
       CASE WHEN starts_with(r.endpoint, '/api/') THEN 'API'
            WHEN starts_with(r.endpoint, '/admin') THEN 'ADMIN' ELSE 'WEB' END AS endpoint_type,
       CASE WHEN r.status_code < 300 THEN 'SUCCESS' WHEN r.status_code < 400 THEN 'REDIRECT'
            WHEN r.status_code < 500 THEN 'CLIENT_ERROR' ELSE 'SERVER_ERROR' END AS status_category,
       CASE WHEN r.response_time_ms < 500 THEN 'FAST' WHEN r.response_time_ms < 2000 THEN 'NORMAL'
            ELSE 'SLOW' END AS performance_class
FROM request_log r
WHERE r."timestamp" IS NOT NULL AND r.ip_address IS NOT NULL AND r.endpoint IS NOT NULL

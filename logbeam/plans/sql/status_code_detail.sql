SELECT status_code, count(*)::BIGINT AS request_count,
       CASE WHEN status_code < 300 THEN 'SUCCESS' WHEN status_code < 400 THEN 'REDIRECT'
            WHEN status_code < 500 THEN 'CLIENT_ERROR' ELSE 'SERVER_ERROR' END AS status_category,
       coalesce(status_code IN (200, 201, 301, 400, 404, 500), false) AS in_allowed_set
FROM request_log GROUP BY status_code

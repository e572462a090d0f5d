SELECT 'basic' AS profile, (SELECT count(*) FROM basic_rows)::BIGINT AS valid_rows,
       (SELECT count(*) FROM request_log_text)::BIGINT AS total_rows,
       ((SELECT count(*) FROM request_log_text) - (SELECT count(*) FROM basic_rows))::BIGINT AS dropped_rows
UNION ALL
SELECT 'extended', (SELECT count(*) FROM silver_rows)::BIGINT, (SELECT count(*) FROM request_log)::BIGINT,
       ((SELECT count(*) FROM request_log) - (SELECT count(*) FROM silver_rows))::BIGINT

WITH o AS (
  SELECT body FROM json_log_lines WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
), k AS (
  SELECT unnest(list_distinct(json_keys(body))) AS key_name FROM o
), seen AS (SELECT key_name, count(*) AS c FROM k GROUP BY key_name),
wanted AS (
  SELECT unnest(['log_id', 'ip_address', 'timestamp', 'endpoint', 'status_code', 'response_time_ms', 'user_agent',
                 'country', 'bytes_sent']) AS key_name
)
SELECT coalesce(seen.key_name, wanted.key_name) AS key_name, coalesce(c, 0)::BIGINT AS line_count,
       ((SELECT count(*) FROM o) - coalesce(c, 0))::BIGINT AS missing_count,
       coalesce(seen.key_name, wanted.key_name) IN ('log_id', 'ip_address', 'timestamp', 'endpoint', 'status_code',
                                                    'response_time_ms', 'user_agent', 'country', 'bytes_sent') AS is_expected
FROM seen FULL OUTER JOIN wanted ON seen.key_name = wanted.key_name

WITH l AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS is_obj FROM json_log_lines
), o AS (
  SELECT * FROM l WHERE is_obj AND json_type(body, '$.log_id') = 'VARCHAR' AND json_extract_string(body, '$.log_id') <> ''
)
SELECT json_extract_string(body, '$.log_id') AS log_id,
       CASE WHEN json_type(body, '$.ip_address') = 'VARCHAR' THEN json_extract_string(body, '$.ip_address') END AS ip_address,
       CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(body, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?')
            THEN try_strptime(replace(rtrim(json_extract_string(body, '$.timestamp'), 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'
            WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN to_timestamp(json_extract(body, '$.timestamp')::BIGINT) END AS "timestamp",
       CASE WHEN json_type(body, '$.endpoint') = 'VARCHAR' THEN json_extract_string(body, '$.endpoint') END AS endpoint,
       CASE WHEN json_type(body, '$.status_code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(body, '$.status_code')::VARCHAR AS INTEGER) END AS status_code,
       CASE WHEN json_type(body, '$.response_time_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(body, '$.response_time_ms')::VARCHAR AS INTEGER) END AS response_time_ms,
       CASE WHEN json_type(body, '$.user_agent') = 'VARCHAR' THEN json_extract_string(body, '$.user_agent') END AS user_agent,
       CASE WHEN json_type(body, '$.country') = 'VARCHAR' THEN json_extract_string(body, '$.country') END AS country,
       CASE WHEN json_type(body, '$.bytes_sent') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(body, '$.bytes_sent')::VARCHAR AS INTEGER) END AS bytes_sent,
       "year", "month"
FROM o

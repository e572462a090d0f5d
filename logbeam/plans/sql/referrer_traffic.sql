-- Traffic of the landed JSON lines per referring page and request method.
WITH l AS (
  SELECT body, CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS is_obj FROM json_log_lines
), o AS (
  SELECT body,
         CASE WHEN json_type(body, '$.referrer') = 'VARCHAR' THEN json_extract_string(body, '$.referrer') END AS referrer,
         CASE WHEN json_type(body, '$.request_method') = 'VARCHAR'
              THEN json_extract_string(body, '$.request_method') END AS request_method
  FROM l WHERE is_obj AND json_type(body, '$.log_id') = 'VARCHAR' AND json_extract_string(body, '$.log_id') <> ''
), r AS (
  SELECT referrer, request_method,
         CASE WHEN json_type(body, '$.ip_address') = 'VARCHAR' THEN json_extract_string(body, '$.ip_address') END AS ip_address,
         CASE WHEN json_type(body, '$.endpoint') = 'VARCHAR' THEN 1 END AS endpoint,
         CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(body, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?')
              THEN try_strptime(replace(rtrim(json_extract_string(body, '$.timestamp'), 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'
              WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN to_timestamp(json_extract(body, '$.timestamp')::BIGINT) END AS ts,
         CASE WHEN json_type(body, '$.status_code') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract(body, '$.status_code')::VARCHAR AS INTEGER) END AS status_code,
         CASE WHEN json_type(body, '$.response_time_ms') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract(body, '$.response_time_ms')::VARCHAR AS INTEGER) END AS response_time_ms
  FROM o
)
SELECT referrer, request_method, count(*)::BIGINT AS total_requests, count(DISTINCT ip_address)::BIGINT AS distinct_clients,
       avg(response_time_ms) AS avg_response_time,
       100.0::DOUBLE * count(*) FILTER (status_code < 300) / count(*) AS success_rate
FROM r WHERE ip_address IS NOT NULL AND ts IS NOT NULL AND endpoint IS NOT NULL
GROUP BY referrer, request_method

WITH l AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM json_log_lines
), u AS (
  SELECT *, CASE WHEN is_obj THEN coalesce(json_type(body, '$.log_id') = 'VARCHAR'
                                           AND json_extract_string(body, '$.log_id') <> '', false)
                 ELSE false END AS usable
  FROM l
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(body, '\s*') THEN 'blank' WHEN NOT is_obj THEN 'malformed' ELSE 'missing_log_id' END AS reason,
       body
FROM u WHERE NOT usable

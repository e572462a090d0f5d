SELECT column_name, (n - nn)::BIGINT AS null_count, nn::BIGINT AS non_null_count
FROM (
  SELECT count(*) AS n, count(log_id) AS c1, count(ip_address) AS c2, count("timestamp") AS c3,
         count(endpoint) AS c4, count(status_code) AS c5, count(response_time_ms) AS c6,
         count(user_agent) AS c7, count(country) AS c8, count(bytes_sent) AS c9, count(received_at) AS c10
  FROM request_log
) t,
LATERAL (VALUES ('log_id', c1), ('ip_address', c2), ('timestamp', c3), ('endpoint', c4), ('status_code', c5),
                ('response_time_ms', c6), ('user_agent', c7), ('country', c8), ('bytes_sent', c9),
                ('received_at', c10)) v(column_name, nn)

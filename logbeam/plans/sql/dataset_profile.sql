SELECT count(*)::BIGINT AS row_count, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       10::INTEGER AS column_count
FROM request_log

SELECT count(*)::BIGINT AS total_rows, count(DISTINCT log_id)::BIGINT AS distinct_ids,
       (count(*) - count(DISTINCT log_id))::BIGINT AS repeated_rows,
       count(*) = count(DISTINCT log_id) AS is_unique
FROM request_log

SELECT count(status_code)::BIGINT AS checked_rows,
       count_if(status_code NOT IN (200, 201, 301, 400, 404, 500))::BIGINT AS outside_count,
       count_if(status_code NOT IN (200, 201, 301, 400, 404, 500)) = 0 AS passed
FROM request_log

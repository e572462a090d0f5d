SELECT endpoint, endpoint_type,
       count_if(status_category = 'SUCCESS')::BIGINT AS success, count_if(status_category = 'REDIRECT')::BIGINT AS redirect,
       count_if(status_category = 'CLIENT_ERROR')::BIGINT AS client_error,
       count_if(status_category = 'SERVER_ERROR')::BIGINT AS server_error, count(*)::BIGINT AS total_requests
FROM silver_rows GROUP BY endpoint, endpoint_type

SELECT ip_address, count(*)::BIGINT AS request_count,
       count_if(status_category IN ('CLIENT_ERROR', 'SERVER_ERROR'))::BIGINT AS error_count,
       count_if(status_category IN ('CLIENT_ERROR', 'SERVER_ERROR'))::DOUBLE * 100 / count(*) AS error_pct,
       count(DISTINCT endpoint)::BIGINT AS distinct_endpoints,
       count_if(is_bot)::DOUBLE * 100 / count(*) AS bot_share_pct
FROM silver_rows GROUP BY ip_address
HAVING count(*) > 100 AND count_if(status_category IN ('CLIENT_ERROR', 'SERVER_ERROR'))::DOUBLE * 100 / count(*) > 20

SELECT user_agent, count(*)::BIGINT AS request_count, count(DISTINCT ip_address)::BIGINT AS distinct_clients,
       count_if(status_category IN ('CLIENT_ERROR', 'SERVER_ERROR'))::DOUBLE * 100 / count(*) AS error_pct,
       count(*)::DOUBLE * 100 / (SELECT count(*) FROM silver_rows WHERE is_bot) AS share_of_bot_pct
FROM silver_rows WHERE is_bot GROUP BY user_agent

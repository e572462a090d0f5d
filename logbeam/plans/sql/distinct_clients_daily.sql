SELECT "date", count(DISTINCT ip_address)::BIGINT AS distinct_clients, count(*)::BIGINT AS total_requests,
       count(*)::DOUBLE / count(DISTINCT ip_address) AS requests_per_client
FROM silver_rows GROUP BY "date"

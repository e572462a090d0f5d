WITH firsts AS (SELECT ip_address, min("date") AS d FROM silver_rows GROUP BY ip_address),
news AS (SELECT d AS "date", count(*) AS c FROM firsts GROUP BY d),
active AS (SELECT "date", count(DISTINCT ip_address) AS a FROM silver_rows GROUP BY "date")
SELECT active."date", coalesce(c, 0)::BIGINT AS new_clients, a::BIGINT AS active_clients,
       coalesce(c, 0)::DOUBLE * 100 / a AS new_client_pct
FROM active LEFT JOIN news ON active."date" = news."date"

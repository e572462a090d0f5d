WITH coded AS (
  SELECT ip_address, nullif(upper(trim(country)), '') AS code FROM silver_rows
), per_code AS (
  SELECT ip_address, code, count(*) AS n FROM coded GROUP BY ip_address, code
), per_ip AS (
  SELECT ip_address, sum(n)::BIGINT AS request_count,
         list_sort(list(code) FILTER (WHERE code IS NOT NULL)) AS countries,
         sum(n) FILTER (WHERE code IS NOT NULL) AS coded_rows,
         arg_min(code, (-n, code)) FILTER (WHERE code IS NOT NULL) AS top_country,
         max(n) FILTER (WHERE code IS NOT NULL) AS top_n
  FROM per_code GROUP BY ip_address
)
SELECT ip_address, countries, request_count, top_country, top_n::DOUBLE * 100 / coded_rows AS top_country_pct
FROM per_ip WHERE len(countries) >= 2

WITH t AS (SELECT * FROM silver_rows WHERE response_time_ms IS NOT NULL),
types AS (
  SELECT endpoint_type, quantile_cont(response_time_ms, 0.5) AS p50, quantile_cont(response_time_ms, 0.95) AS p95,
         quantile_cont(response_time_ms, 0.99) AS p99
  FROM t GROUP BY endpoint_type
)
SELECT country, t.endpoint_type, count(*) AS timed_requests,
       quantile_cont(response_time_ms, 0.5) AS p50_response_time,
       quantile_cont(response_time_ms, 0.95) AS p95_response_time,
       quantile_cont(response_time_ms, 0.99) AS p99_response_time,
       any_value(p50) AS type_p50_response_time, any_value(p95) AS type_p95_response_time,
       any_value(p99) AS type_p99_response_time
FROM t JOIN types ON t.endpoint_type = types.endpoint_type GROUP BY country, t.endpoint_type

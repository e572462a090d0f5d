WITH per_endpoint AS (
  SELECT endpoint, count(*)::BIGINT AS request_count, avg(response_time_ms) AS avg_response_time,
         count_if(status_category = 'server_error')::DOUBLE * 100 / count(*) AS error_rate
  FROM basic_rows GROUP BY endpoint
), baseline AS (SELECT avg(response_time_ms) AS b FROM basic_rows)
SELECT endpoint, request_count, avg_response_time, error_rate
FROM per_endpoint, baseline
WHERE coalesce(avg_response_time > b * 3.0::DOUBLE, false) OR coalesce(error_rate > 10, false)

WITH el AS (SELECT avg(response_time_ms) AS m FROM silver_rows GROUP BY endpoint, endpoint_type)
SELECT avg(m) AS global_avg_response, stddev_samp(m) AS global_std_response FROM el

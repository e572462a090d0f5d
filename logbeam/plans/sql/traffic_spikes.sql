WITH h AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hs, count(*)::BIGINT AS request_count
  FROM silver_rows GROUP BY hs
), b AS (SELECT avg(request_count) AS baseline_mean, stddev_samp(request_count) AS baseline_std FROM h)
SELECT hs AT TIME ZONE 'UTC' AS window_start, (hs + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       request_count, baseline_mean, baseline_std, (request_count - baseline_mean) / baseline_std AS z_score
FROM h, b WHERE request_count > baseline_mean + 3 * baseline_std

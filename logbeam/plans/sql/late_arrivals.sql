WITH lags AS (
  SELECT (epoch_us(received_at) - epoch_us("timestamp"))::DOUBLE / 1000000 AS lag
  FROM request_log WHERE "timestamp" IS NOT NULL
), b AS (
  SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 60 THEN 'seconds' WHEN lag <= 3600 THEN 'minutes'
              WHEN lag <= 86400 THEN 'hours' ELSE 'days' END AS lateness_bucket, lag FROM lags
)
SELECT lateness_bucket, count(*)::BIGINT AS row_count,
       count(*)::DOUBLE * 100 / (SELECT count(*) FROM lags) AS share_pct, max(lag) AS max_lag_seconds
FROM b GROUP BY lateness_bucket

-- Visits that request /home, then /api/products, then /checkout, each at the time of the one before or later.
WITH t AS (
  SELECT ip_address, "timestamp" AS ts, endpoint,
         lag("timestamp") OVER (PARTITION BY ip_address ORDER BY "timestamp") AS prev
  FROM silver_rows
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip_address ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
), one AS (
  SELECT ip_address, sid, min(ts) AS reached FROM s WHERE endpoint = '/home' GROUP BY ALL
), two AS (
  SELECT s.ip_address, s.sid, min(ts) AS reached FROM s JOIN one USING (ip_address, sid)
  WHERE endpoint = '/api/products' AND ts >= one.reached GROUP BY ALL
), three AS (
  SELECT s.ip_address, s.sid, min(ts) AS reached FROM s JOIN two USING (ip_address, sid)
  WHERE endpoint = '/checkout' AND ts >= two.reached GROUP BY ALL
), n AS (
  SELECT 1 AS stage, '/home' AS endpoint, count(*) AS sessions, count(DISTINCT ip_address) AS distinct_clients FROM one
  UNION ALL SELECT 2, '/api/products', count(*), count(DISTINCT ip_address) FROM two
  UNION ALL SELECT 3, '/checkout', count(*), count(DISTINCT ip_address) FROM three
)
SELECT *, 100.0::DOUBLE * sessions / nullif(lag(sessions) OVER (ORDER BY stage), 0) AS pct_of_previous FROM n

-- Clients by the week (from Sunday) they were first seen in, and how many come back in each week since.
WITH weeks AS (
  SELECT DISTINCT ip_address, "date" - (day_of_week - 1) AS week FROM silver_rows
  WHERE "timestamp" <= received_at AND "timestamp" >= received_at - INTERVAL 4 DAYS
), firsts AS (SELECT ip_address, min(week) AS cohort FROM weeks GROUP BY ip_address),
grid AS (
  SELECT cohort, clients, unnest(range(0, ((SELECT max(week) FROM weeks) - cohort) // 7 + 1)) AS later
  FROM (SELECT cohort, count(*) AS clients FROM firsts GROUP BY cohort)
), active AS (SELECT cohort, week, count(*) AS n FROM weeks JOIN firsts USING (ip_address) GROUP BY ALL)
SELECT g.cohort AS cohort_week, later::INTEGER AS weeks_later, clients::BIGINT AS cohort_clients,
       coalesce(n, 0)::BIGINT AS active_clients, coalesce(n, 0) * 100.0::DOUBLE / clients AS retention_pct
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.week = g.cohort + (later * 7)::INTEGER

-- Requests per day that a block list fed by the analysts' labels would have stopped, and how many wrongly.
WITH verdicts AS (
  SELECT ip_address, labelled_at,
         CASE WHEN count(is_bot) = count(*) AND bool_and(is_bot) = bool_or(is_bot) THEN bool_and(is_bot) END AS verdict
  FROM ip_labels GROUP BY ALL
), finals AS (
  SELECT ip_address, verdict AS final FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY labelled_at DESC) = 1
), judged AS (
  SELECT s."date", coalesce(v.verdict, false) AS blocked, coalesce(NOT f.final, false) AS cleared
  FROM silver_rows s ASOF LEFT JOIN verdicts v ON s.ip_address = v.ip_address AND s."timestamp" >= v.labelled_at
  LEFT JOIN finals f ON s.ip_address = f.ip_address
)
SELECT "date", count(*)::BIGINT AS total_requests, count_if(blocked)::BIGINT AS blocked_requests,
       count_if(blocked) * 100.0::DOUBLE / count(*) AS blocked_pct, count_if(blocked AND cleared)::BIGINT AS wrongly_blocked
FROM judged GROUP BY "date"

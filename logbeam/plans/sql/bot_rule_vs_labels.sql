WITH cur AS (
  SELECT ip_address, is_bot AS labelled_bot FROM (
    SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY labelled_at DESC, is_bot DESC NULLS LAST) AS rn
    FROM ip_labels
  ) WHERE rn = 1 AND is_bot IS NOT NULL
), per_ip AS (
  SELECT ip_address, bool_or(is_bot) AS rule_flagged, count(*) AS requests FROM silver_rows GROUP BY ip_address
)
SELECT labelled_bot, rule_flagged, count(*)::BIGINT AS address_count, sum(requests)::BIGINT AS request_count
FROM per_ip JOIN cur USING (ip_address) GROUP BY labelled_bot, rule_flagged

SELECT status_category, count(*)::BIGINT AS "count" FROM silver_rows GROUP BY status_category

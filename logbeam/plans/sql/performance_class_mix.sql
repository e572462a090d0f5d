SELECT endpoint_type, performance_class, count(*)::BIGINT AS request_count,
       count(*)::DOUBLE * 100 / sum(count(*)) OVER (PARTITION BY endpoint_type) AS share_pct
FROM silver_rows GROUP BY endpoint_type, performance_class

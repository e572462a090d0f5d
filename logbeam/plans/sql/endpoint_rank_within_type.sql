WITH p AS (SELECT endpoint_type, endpoint, count(*)::BIGINT AS total_requests FROM silver_rows GROUP BY endpoint, endpoint_type),
s AS (
  SELECT *, rank() OVER (PARTITION BY endpoint_type ORDER BY total_requests DESC)::INTEGER AS type_rank,
         total_requests::DOUBLE * 100 / sum(total_requests) OVER (PARTITION BY endpoint_type) AS share_of_type_pct
  FROM p
)
SELECT *, sum(share_of_type_pct) OVER (PARTITION BY endpoint_type ORDER BY total_requests DESC, endpoint ASC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM s

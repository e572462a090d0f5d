SELECT endpoint, endpoint_type, latency_rank, log_id, ip_address, "timestamp", response_time_ms, status_code
FROM (
  SELECT *, rank() OVER (PARTITION BY endpoint, endpoint_type ORDER BY response_time_ms DESC)::INTEGER AS latency_rank
  FROM silver_rows WHERE response_time_ms IS NOT NULL
) WHERE latency_rank <= 3

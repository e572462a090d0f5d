SELECT count_if(response_time_ms < 50)::BIGINT AS below_count, count_if(response_time_ms > 6000)::BIGINT AS above_count,
       (count_if(response_time_ms < 50) + count_if(response_time_ms > 6000))::BIGINT AS outside_count,
       (count_if(response_time_ms < 50) + count_if(response_time_ms > 6000)) = 0 AS passed
FROM request_log

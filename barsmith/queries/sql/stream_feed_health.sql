SELECT exchange, date_trunc('hour', recv_ts) AS recv_hour, sum(copies)::BIGINT AS row_count,
       count(*) AS tick_count,
       count(*) FILTER (ts IS NULL OR price IS NULL OR NOT isfinite(price)) AS broken_count,
       count(*) FILTER (recv_ts > ts + INTERVAL 60 SECOND) AS late_count,
       max(epoch_us(recv_ts) - epoch_us(ts)) AS max_delay_us
FROM (SELECT *, count(*) AS copies FROM ticks GROUP BY ALL)
GROUP BY ALL

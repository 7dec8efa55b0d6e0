WITH timely AS (SELECT * FROM ({{live_ticks}}) WHERE abs(epoch_us(received_at) - ts * 1000) <= 60e6)
SELECT ticker, minute_ts, first(price ORDER BY ts, msg_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, msg_id) AS close, count(*)::INTEGER AS tick_count
FROM timely
WHERE minute_ts + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM timely)
GROUP BY ALL

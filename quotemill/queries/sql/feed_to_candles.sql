WITH trades AS (
    SELECT *, (time_bucket(INTERVAL 5 SECOND, received_at), ts, frame_id, position) AS place
    FROM ({{feed_trades}})
)
SELECT ticker, date_trunc('minute', try(epoch_ms(ts))) AS minute_ts,
       first(price ORDER BY place) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY place) AS close, count(*)::INTEGER AS tick_count
FROM trades
WHERE minute_ts IS NOT NULL
GROUP BY ALL

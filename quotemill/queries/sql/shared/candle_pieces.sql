-- What each trigger contributes to each candle.
SELECT ticker, minute_ts, trigger_start,
       first(price ORDER BY ts, msg_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, msg_id) AS close, count(*)::INTEGER AS tick_count
FROM ({{live_ticks}})
GROUP BY ALL

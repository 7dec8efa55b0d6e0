SELECT ticker, date_trunc('minute', event_time) AS minute_ts,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, count(*)::INTEGER AS tick_count
FROM ({{complete_ticks}})
GROUP BY ALL

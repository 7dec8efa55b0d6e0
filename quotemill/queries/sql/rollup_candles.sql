SELECT ticker, width_minutes, time_bucket(to_minutes(width_minutes), minute_ts) AS slot_start,
       first(open ORDER BY minute_ts) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY minute_ts) FILTER (close IS NOT NULL) AS close,
       sum(tick_count)::BIGINT AS tick_count, count(*) AS candle_count
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM stored_candles)
GROUP BY ALL

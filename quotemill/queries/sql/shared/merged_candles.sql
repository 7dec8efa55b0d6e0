-- The stored candles after the consumer has merged every tick into them.
WITH fresh AS (
    SELECT ticker, minute_ts, arg_min(open, trigger_start) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, trigger_start) AS close, sum(tick_count) AS tick_count
    FROM ({{candle_pieces}})
    GROUP BY ALL
)
SELECT ticker, minute_ts,
       if(stored.ticker IS NULL, fresh.open, stored.open) AS open,
       greatest(stored.high, fresh.high) AS high, least(stored.low, fresh.low) AS low,
       coalesce(fresh.close, stored.close) AS close,
       (if(stored.ticker IS NULL, 0, stored.tick_count) + coalesce(fresh.tick_count, 0))::INTEGER
           AS tick_count
FROM stored_candles AS stored FULL JOIN fresh USING (ticker, minute_ts)

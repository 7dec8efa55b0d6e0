WITH latest AS (
    SELECT * FROM stored_candles
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY minute_ts DESC) <= 60
)
SELECT ticker, minute_ts,
       (row_number() OVER (PARTITION BY ticker ORDER BY minute_ts))::INTEGER AS position,
       open, high, low, close, tick_count
FROM latest

WITH minutes AS (
    SELECT ticker,
           unnest(generate_series(min(minute_ts), max(minute_ts), INTERVAL 1 MINUTE)) AS minute_ts
    FROM stored_candles
    GROUP BY ticker, stored_candles.minute_ts::DATE
), joined AS (
    SELECT *, stored IS NULL AS filled,
           last_value(close IGNORE NULLS) OVER (
               PARTITION BY ticker, minute_ts::DATE ORDER BY minute_ts) AS carried
    FROM minutes LEFT JOIN (SELECT *, true AS stored FROM stored_candles) USING (ticker, minute_ts)
)
SELECT ticker, minute_ts, if(filled, carried, open) AS open, if(filled, carried, high) AS high,
       if(filled, carried, low) AS low, if(filled, carried, close) AS close,
       if(filled, 0, tick_count) AS tick_count, filled
FROM joined

WITH bars AS (SELECT * FROM daily_prices), latest_candles AS (
    SELECT * FROM stored_candles
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY minute_ts DESC) <= 60
), intraday AS (
    SELECT ticker, list(close ORDER BY minute_ts) AS closes FROM latest_candles GROUP BY ticker
)
SELECT ticker, last_date, last_close, ma_7, ma_30, last_daily_return_pct AS daily_return_pct,
       period_return_pct, price AS live_price, change_pct, coalesce(closes, []) AS intraday_closes
FROM ({{summary}})
LEFT JOIN stored_quotes USING (ticker)
LEFT JOIN intraday USING (ticker)

WITH bars AS (
    SELECT * FROM staged_prices WHERE trade_date IS NOT NULL
    UNION ALL
    SELECT * FROM daily_prices ANTI JOIN staged_prices USING (ticker, trade_date)
)
SELECT ticker, trade_date, close, prev_close, daily_return_pct, ma_7, ma_30, volatility_30d
FROM ({{indicators}})

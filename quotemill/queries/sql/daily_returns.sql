WITH bars AS (SELECT * FROM daily_prices)
SELECT ticker, trade_date, close, prev_close, daily_return_pct FROM ({{indicators}})

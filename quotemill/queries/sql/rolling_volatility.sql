WITH bars AS (SELECT * FROM daily_prices)
SELECT ticker, trade_date, daily_return_pct, volatility_30d FROM ({{indicators}})

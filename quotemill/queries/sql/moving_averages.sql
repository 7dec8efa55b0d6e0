WITH bars AS (SELECT * FROM daily_prices)
SELECT ticker, trade_date, close, ma_7, ma_30 FROM ({{indicators}})

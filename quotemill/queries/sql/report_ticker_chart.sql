WITH bars AS (SELECT * FROM daily_prices WHERE ticker = 'QXAVEL')
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS position, open, high, low, close,
       ma_7, ma_30, daily_return_pct, volatility_30d
FROM ({{indicators}})

WITH bars AS (SELECT * FROM daily_prices)
SELECT * EXCLUDE (ma_7, ma_30) FROM ({{summary}})

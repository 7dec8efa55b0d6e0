WITH bars AS (SELECT * FROM daily_prices)
SELECT ticker, rank() OVER (ORDER BY period_return_pct DESC NULLS FIRST) AS position,
       last_close, period_return_pct, volatility_30d, avg_volume
FROM ({{summary}})

SELECT DISTINCT ticker, dense_rank() OVER (ORDER BY ticker) AS position FROM daily_prices

SELECT ticker, trade_date, factor,
       open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, adj_close,
       (adj_close / lag(adj_close) OVER days - 1) * 100 AS total_return_pct,
       (abs(factor - lag(factor) OVER days) > 0.001 * lag(factor) OVER days) IS TRUE AS action_day
FROM (SELECT *, adj_close / close AS factor FROM daily_prices WHERE close > 0 AND adj_close > 0)
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)

WITH runs AS (
    SELECT *, unnest([20, 30, 60]) AS long_days
    FROM (SELECT *, unnest([5, 7, 10]) AS short_days FROM daily_prices WHERE close > 0)
), signals AS (
    SELECT *, row_number() OVER days AS bar_no,
           bar_no >= long_days AND avg(close) OVER (days ROWS short_days - 1 PRECEDING)
               - avg(close) OVER (days ROWS long_days - 1 PRECEDING) > 1e-6 AS is_in
    FROM runs
    WINDOW days AS (PARTITION BY ticker, short_days, long_days ORDER BY trade_date)
), positions AS (
    SELECT *, lag(is_in, 1, false) OVER days AS held, lag(is_in, 2, false) OVER days AS held_before,
           close / lag(close) OVER days AS growth
    FROM signals
    WINDOW days AS (PARTITION BY ticker, short_days, long_days ORDER BY trade_date)
)
SELECT ticker, short_days, long_days, count(*) FILTER (held) AS days_held,
       count(*) FILTER (held AND NOT held_before) AS entries,
       (coalesce(product(growth) FILTER (held), 1) - 1) * 100 AS strategy_return_pct,
       (arg_max(close, bar_no) / max(close) FILTER (bar_no = long_days) - 1) * 100
           AS hold_return_pct
FROM positions
GROUP BY ticker, short_days, long_days
HAVING count(*) > long_days

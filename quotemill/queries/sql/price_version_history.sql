WITH observed AS (
    SELECT ticker, trade_date, close, run_date AS valid_from FROM ({{cleaned_runs}})
    UNION ALL
    SELECT ticker, trade_date, close, NULL FROM daily_prices
), changes AS (
    SELECT * FROM observed
    QUALIFY close IS DISTINCT FROM
        lag(close) OVER (PARTITION BY ticker, trade_date ORDER BY valid_from NULLS FIRST)
)
SELECT ticker, trade_date, (row_number() OVER bar)::INTEGER AS version, close, valid_from,
       lead(valid_from) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY ticker, trade_date ORDER BY valid_from NULLS FIRST)

-- Every row of "bars" with its indicators, rounded to 15 digits and then half away from zero.
WITH lagged AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close FROM bars
), with_return AS (
    SELECT *,
           round(printf('%.14e', (close / nullif(prev_close, 0) - 1) * 100)::DECIMAL(38, 20), 3)
               ::DOUBLE AS daily_return_pct
    FROM lagged
)
SELECT *,
       round(printf('%.14e', avg(close) OVER week)::DECIMAL(38, 20), 2)::DOUBLE AS ma_7,
       round(printf('%.14e', avg(close) OVER month)::DECIMAL(38, 20), 2)::DOUBLE AS ma_30,
       round(printf('%.14e', stddev_samp(daily_return_pct) OVER month)::DECIMAL(38, 20), 3)
           ::DOUBLE AS volatility_30d
FROM with_return
WINDOW week AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING),
       month AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING)

WITH days AS (
    SELECT DISTINCT trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM daily_prices
), expected AS (
    SELECT ticker, trade_date, day_no
    FROM (SELECT ticker, min(trade_date) AS listed FROM daily_prices GROUP BY ticker)
    JOIN days ON trade_date > listed
), missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS gap
    FROM expected ANTI JOIN daily_prices USING (ticker, trade_date)
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days,
       max(trade_date) = (SELECT max(trade_date) FROM days) AS still_open
FROM missed
GROUP BY ticker, gap

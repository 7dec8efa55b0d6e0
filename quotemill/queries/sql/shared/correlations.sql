-- Every pair that shares a list and 30 days with returns.
WITH members AS ({{members}}), returns AS (
    SELECT ticker, trade_date, r FROM ({{returns}}) WHERE r IS NOT NULL
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS list_count
    FROM members AS a JOIN members AS b ON a.list_id = b.list_id AND a.ticker < b.ticker
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, list_count, count(*) AS common_days,
       CASE WHEN least(stddev_samp(a.r), stddev_samp(b.r)) > 1e-6
            THEN corr(a.r, b.r) END AS correlation
FROM pairs
JOIN returns AS a ON a.ticker = ticker_a
JOIN returns AS b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ALL
HAVING count(*) >= 30

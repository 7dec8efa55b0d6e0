-- Every bar with its unrounded return, null after no close or a zero one.
SELECT *,
       (close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1) * 100 AS r
FROM daily_prices

WITH averages AS (
    SELECT ticker, trade_date, close, row_number() OVER days AS bar_no,
           avg(close) OVER (days ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER (days ROWS 29 PRECEDING) AS ma_30
    FROM daily_prices
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date, if(ma_7 > ma_30, 'up', 'down') AS direction, close, ma_7, ma_30
FROM averages
WHERE bar_no >= 30 AND abs(ma_7 - ma_30) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)

WITH judged AS (
    SELECT *, median(price) OVER around AS median_price, count(*) OVER around AS neighbours
    FROM ({{complete_ticks}})
    WINDOW around AS (PARTITION BY ticker, trade_date ORDER BY ts, tick_id
                      ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT tick_id, ticker, ts, price, median_price, (price / median_price - 1) * 100 AS deviation_pct
FROM judged
WHERE neighbours >= 5 AND median_price > 0 AND abs(price - median_price) > 0.1 * median_price

WITH bars AS (
    SELECT ticker, trade_date, close,
           max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak,
           (close / peak - 1) * 100 AS depth
    FROM daily_prices WHERE close > 0
), troughs AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth, trade_date) = 1
)
SELECT t.ticker, t.depth AS max_drawdown_pct,
       max(b.trade_date) FILTER (b.trade_date <= t.trade_date) AS peak_date,
       if(t.depth < 0, t.trade_date, NULL) AS trough_date,
       min(b.trade_date) FILTER (b.trade_date > t.trade_date) AS recovery_date
FROM troughs AS t LEFT JOIN bars AS b ON b.ticker = t.ticker AND b.close >= t.peak AND t.depth < 0
GROUP BY ALL

WITH RECURSIVE bars AS (
    SELECT ticker, trade_date, row_number() OVER days AS bar_no,
           greatest(close - lag(close) OVER days, 0) AS gain,
           greatest(lag(close) OVER days - close, 0) AS loss
    FROM daily_prices
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
), smoothed AS (
    SELECT ticker, 15::BIGINT AS bar_no, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM bars WHERE bars.bar_no BETWEEN 2 AND 15 GROUP BY ticker
    UNION ALL
    SELECT bars.ticker, bars.bar_no, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.bar_no = smoothed.bar_no + 1
)
SELECT ticker, trade_date, avg_gain, avg_loss,
       if(avg_gain + avg_loss = 0, 50, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi
FROM bars LEFT JOIN smoothed USING (ticker, bar_no)

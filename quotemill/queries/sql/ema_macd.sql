WITH RECURSIVE bars AS (
    SELECT ticker, trade_date, close,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS bar_no
    FROM daily_prices
), smoothed AS (
    SELECT ticker, trade_date, bar_no, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd_signal
    FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bars.ticker, bars.trade_date, bars.bar_no,
           ema_12 + 2 / 13 * (close - ema_12) AS fast, ema_26 + 2 / 27 * (close - ema_26) AS slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.bar_no = smoothed.bar_no + 1
)
SELECT ticker, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM smoothed

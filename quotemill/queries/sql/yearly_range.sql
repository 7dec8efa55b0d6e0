SELECT ticker, trade_date, close, count(*) OVER past AS past_days,
       max(close) OVER past AS high_52w, min(close) OVER past AS low_52w,
       (close > high_52w) IS TRUE AS new_high, (close < low_52w) IS TRUE AS new_low
FROM daily_prices
WINDOW past AS (PARTITION BY ticker ORDER BY trade_date
                RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)

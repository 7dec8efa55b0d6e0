WITH slots AS (
    SELECT ticker, trade_date, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot,
           last(price ORDER BY ts, tick_id) AS last_price
    FROM ({{complete_ticks}}) WHERE price > 0
    GROUP BY ALL
), moves AS (
    SELECT *, ln(last_price / lag(last_price) OVER day) AS move
    FROM slots
    WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY slot)
)
SELECT ticker, trade_date, count(move) AS move_count,
       100 * sqrt(sum(move * move)) AS realized_vol_pct, 100 * max(abs(move)) AS largest_move_pct
FROM moves
GROUP BY ALL

WITH counted AS (
    SELECT *, ((sum(volume) OVER day - volume) // 10000)::BIGINT AS bar_no
    FROM ({{complete_ticks}}) WHERE volume > 0
    WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY ts, tick_id)
)
SELECT ticker, trade_date, bar_no, min(event_time) AS start_ts, max(event_time) AS end_ts,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS tick_count
FROM counted
GROUP BY ALL

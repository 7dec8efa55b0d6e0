WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY ticker ORDER BY ts, msg_id) AS gap
    FROM ({{live_ticks}})
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30000) OVER (PARTITION BY ticker ORDER BY ts, msg_id) AS burst
    FROM gaps
)
SELECT ticker, min(event_time) AS first_ts, max(event_time) AS last_ts,
       first(price ORDER BY ts, msg_id) AS open, last(price ORDER BY ts, msg_id) AS close,
       count(*) AS tick_count
FROM numbered
GROUP BY ticker, burst

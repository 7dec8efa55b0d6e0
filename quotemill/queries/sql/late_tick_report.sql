WITH arrivals AS (
    SELECT *, epoch_us(received_at) // 1000 - ts AS delay,
           max(ts) OVER (PARTITION BY ticker ORDER BY received_at, tick_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM ticks
    WHERE ticker IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL
)
SELECT ticker, count(*) AS tick_count,
       count(*) FILTER (ts < frontier) AS out_of_order,
       count(*) FILTER (ts < frontier - (frontier % 60000 + 60000) % 60000) AS into_past_minute,
       count(*) FILTER (delay > 5000) AS over_trigger,
       avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM arrivals
GROUP BY ticker

SELECT ticker, ts, price, coalesce(volume, 0) AS volume, count(*) AS copies,
       min(tick_id) AS first_tick_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({{complete_ticks}})
GROUP BY ALL HAVING copies > 1

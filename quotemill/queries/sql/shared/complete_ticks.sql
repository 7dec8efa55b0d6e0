SELECT *, try(epoch_ms(ts)) AS event_time, event_time::DATE AS trade_date
FROM ticks
WHERE ticker IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL

WITH triggered AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) AS trigger_start FROM ({{complete_ticks}})
)
SELECT ticker, date_trunc('minute', epoch_ms(ts)) AS minute_ts,
       first(price ORDER BY trigger_start, ts, tick_id) AS live_open,
       first(price ORDER BY ts, tick_id) AS true_open,
       last(price ORDER BY trigger_start, ts, tick_id) AS live_close,
       last(price ORDER BY ts, tick_id) AS true_close
FROM triggered
GROUP BY ALL HAVING live_open <> true_open OR live_close <> true_close

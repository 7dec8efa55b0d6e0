WITH pieces AS (
    SELECT *, trigger_start < max(trigger_start) OVER () - INTERVAL 10 MINUTE AS is_old
    FROM ({{candle_pieces}})
)
SELECT * EXCLUDE (is_old) FROM pieces WHERE NOT is_old
UNION ALL
SELECT ticker, minute_ts, max(trigger_start), arg_min(open, trigger_start), max(high), min(low),
       arg_max(close, trigger_start), sum(tick_count)::INTEGER
FROM pieces WHERE is_old
GROUP BY ticker, minute_ts

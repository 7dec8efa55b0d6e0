SELECT ticker, tick_id, price, coalesce(volume, 0) AS volume, event_time AS quote_ts
FROM ({{complete_ticks}})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, tick_id DESC) = 1

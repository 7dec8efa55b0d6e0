-- Each ticker's quote from its last trigger, with the price from the trigger before.
WITH per_trigger AS (
    SELECT * FROM ({{live_ticks}})
    QUALIFY row_number() OVER (PARTITION BY ticker, trigger_start ORDER BY ts DESC, msg_id DESC) = 1
)
SELECT ticker, price, coalesce(volume, 0) AS volume, event_time AS quote_ts,
       lag(price) OVER (PARTITION BY ticker ORDER BY trigger_start) AS price_before
FROM per_trigger
QUALIFY trigger_start = max(trigger_start) OVER (PARTITION BY ticker)

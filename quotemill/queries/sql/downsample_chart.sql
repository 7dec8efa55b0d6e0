WITH placed AS (
    SELECT tick_id, ticker, time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start, ts, price
    FROM ({{complete_ticks}})
)
SELECT *, concat_ws(',',
    if(row_number() OVER (slot ORDER BY ts, tick_id) = 1, 'first', NULL),
    if(row_number() OVER (slot ORDER BY ts DESC, tick_id DESC) = 1, 'last', NULL),
    if(row_number() OVER (slot ORDER BY price, ts, tick_id) = 1, 'low', NULL),
    if(row_number() OVER (slot ORDER BY price DESC, ts, tick_id) = 1, 'high', NULL)) AS roles
FROM placed
WINDOW slot AS (PARTITION BY ticker, slot_start)
QUALIFY roles <> ''

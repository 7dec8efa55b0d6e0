WITH appended AS ({{live_ticks}}), usable AS (
    SELECT ticker, price, event_time, false AS is_new, tick_id FROM ({{complete_ticks}})
    UNION ALL
    SELECT ticker, price, event_time, true, msg_id FROM appended
), candles AS (
    SELECT ticker, date_trunc('minute', event_time) AS minute_ts,
           first(price ORDER BY event_time, is_new, tick_id) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY event_time, is_new, tick_id) AS close,
           count(*)::INTEGER AS tick_count
    FROM usable
    GROUP BY ALL
), archived AS (
    SELECT ticker, count(*) AS archived_ticks
    FROM (SELECT ticker FROM ticks UNION ALL SELECT ticker FROM appended)
    GROUP BY ticker
)
SELECT * FROM candles JOIN archived USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY minute_ts DESC) <= 60

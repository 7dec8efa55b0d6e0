WITH steps AS (
    SELECT *, if(volume > 0, volume, 0) AS shares,
           nullif(sign(price - lag(price) OVER day), 0) AS step
    FROM ({{complete_ticks}}) WHERE price > 0
    WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY ts, tick_id)
), sided AS (
    SELECT *, last_value(step IGNORE NULLS) OVER day AS side
    FROM steps
    WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY ts, tick_id)
)
SELECT ticker, date_trunc('hour', event_time) AS hour_ts,
       sum(if(side = 1, shares, 0))::BIGINT AS buy_volume,
       sum(if(side = -1, shares, 0))::BIGINT AS sell_volume,
       sum(if(side IS NULL, shares, 0))::BIGINT AS unsided_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided
GROUP BY ticker, hour_ts

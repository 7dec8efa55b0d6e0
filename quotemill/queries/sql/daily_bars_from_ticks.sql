SELECT ticker, trade_date, first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
       sum(if(volume > 0, volume, 0))::BIGINT AS volume, count(*) AS tick_count
FROM ({{complete_ticks}})
WHERE price > 0
GROUP BY ALL

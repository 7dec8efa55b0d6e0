WITH used AS (SELECT * FROM ({{complete_ticks}}) WHERE price > 0), marks AS (
    SELECT ts AS mark_ts, last(price ORDER BY tick_id) AS mark
    FROM used WHERE ticker = 'QXAVEL' GROUP BY ts
)
SELECT tick_id, ticker, ts, if(ts - mark_ts <= 60000, mark, NULL) AS benchmark_price,
       if(ts - mark_ts <= 60000, ts - mark_ts, NULL) AS age_ms,
       price / benchmark_price AS price_ratio
FROM used ASOF LEFT JOIN marks ON ts >= mark_ts
WHERE ticker <> 'QXAVEL'

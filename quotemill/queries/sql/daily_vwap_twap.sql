WITH timed AS (
    SELECT *, if(volume > 0, volume, 0) AS shares,
           lead(ts) OVER (PARTITION BY ticker, trade_date ORDER BY ts, tick_id) - ts AS lasts
    FROM ({{complete_ticks}}) WHERE price > 0
)
SELECT ticker, trade_date, count(*) AS tick_count, sum(shares)::BIGINT AS volume,
       sum(price * shares) AS turnover, turnover / nullif(sum(shares), 0) AS vwap,
       sum(price * lasts) / nullif(sum(lasts), 0) AS twap
FROM timed
GROUP BY ticker, trade_date

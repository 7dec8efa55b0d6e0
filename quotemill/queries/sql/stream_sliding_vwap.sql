SELECT ticker, minute_ts - to_minutes(minutes_back) AS period_start, count(*) AS tick_count,
       sum(volume)::BIGINT AS volume, sum(price * volume) / sum(volume) AS vwap,
       max(price) AS high, min(price) AS low
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM ({{live_ticks}}))
WHERE price > 0 AND volume > 0
GROUP BY ALL

WITH traded AS (
    SELECT ticker, trade_date, count(*) AS trades, last(price ORDER BY ts, tick_id) AS last_price
    FROM ({{complete_ticks}})
    GROUP BY ALL
), bars AS (
    SELECT * FROM daily_prices WHERE trade_date IN (SELECT trade_date FROM traded)
)
SELECT ticker, trade_date, coalesce(trades, 0) AS tick_count, last_price, close,
       (last_price / nullif(close, 0) - 1) * 100 AS diff_pct,
       CASE WHEN close IS NULL THEN 'no_bar'
            WHEN trades IS NULL THEN 'no_ticks'
            WHEN diff_pct BETWEEN -0.5 AND 0.5 THEN 'agrees'
            ELSE 'differs' END AS status
FROM traded FULL JOIN bars USING (ticker, trade_date)

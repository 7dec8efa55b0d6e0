WITH days AS (
    SELECT trade_date, count(*) AS ticker_count, count(*) FILTER (r > 0) AS advancers,
           count(*) FILTER (r < 0) AS decliners, count(*) FILTER (r = 0) AS unchanged,
           avg(r) AS mean_return_pct, median(r) AS median_return_pct
    FROM ({{returns}})
    GROUP BY trade_date
)
SELECT *,
       100 * product(1 + coalesce(mean_return_pct, 0) / 100) OVER (ORDER BY trade_date)
           AS index_level
FROM days

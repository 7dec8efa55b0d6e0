WITH days AS (
    SELECT list_id, trade_date, count(*) AS members_priced, avg(r) AS return_pct
    FROM ({{members}}) JOIN ({{returns}}) USING (ticker)
    WHERE r IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       100 * product(1 + return_pct / 100) OVER (PARTITION BY list_id ORDER BY trade_date) AS level
FROM days

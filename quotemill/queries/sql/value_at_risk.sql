WITH histories AS (
    SELECT ticker, count(*) AS return_days, stddev_samp(r) AS deviation,
           list(r ORDER BY r)[:(count(*) + 19) // 20] AS worst
    FROM ({{returns}}) WHERE r IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, return_days, -worst[-1] AS var_95_pct, -list_avg(worst) AS shortfall_95_pct,
       deviation * sqrt(252) AS annual_volatility_pct
FROM histories
WHERE return_days >= 20

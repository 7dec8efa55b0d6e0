WITH paired AS (
    SELECT ticker, r, avg(r) OVER (PARTITION BY trade_date) AS market
    FROM ({{returns}}) WHERE r IS NOT NULL
)
SELECT ticker, count(*) AS return_days,
       if(stddev_samp(market) > 1e-6, regr_slope(r, market), NULL) AS beta,
       if(stddev_samp(market) > 1e-6, regr_intercept(r, market), NULL) AS alpha,
       if(least(stddev_samp(market), stddev_samp(r)) > 1e-6, corr(r, market), NULL) AS correlation
FROM paired
GROUP BY ticker
HAVING count(*) >= 30

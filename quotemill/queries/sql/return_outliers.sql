SELECT ticker, trade_date, r AS return_pct, avg(r) OVER baseline AS base_mean,
       stddev_samp(r) OVER baseline AS base_std, (r - base_mean) / base_std AS z_score
FROM ({{returns}})
WINDOW baseline AS (PARTITION BY ticker ORDER BY trade_date
                    ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(r) OVER baseline >= 20 AND base_std > 1e-6 AND abs(z_score) > 4

WITH periods AS (
    SELECT ticker, period, date_trunc(period, trade_date)::DATE AS period_start,
           first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY trade_date) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM daily_prices)
    GROUP BY ALL
)
SELECT *, (close / nullif(lag(close) OVER in_order, 0) - 1) * 100 AS return_pct
FROM periods
WINDOW in_order AS (PARTITION BY ticker, period ORDER BY period_start)

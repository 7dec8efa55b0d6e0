-- Each ticker's first and last day, price range, mean volume and last return, all unrounded.

CREATE OR REPLACE VIEW analytics.daily_returns AS
SELECT ticker, trade_date, close, prev_close,
       (close / nullif(prev_close, 0) - 1) * 100 AS daily_return_pct
FROM (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
    FROM core.stock_prices
);

DROP TABLE IF EXISTS analytics.ticker_bounds;

CREATE TABLE analytics.ticker_bounds AS
SELECT *
FROM (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
           max(high) AS period_high, min(low) AS period_low, avg(volume) AS avg_volume
    FROM core.stock_prices
    GROUP BY ticker
)
JOIN (
    SELECT ticker, max_by(daily_return_pct, trade_date) AS last_return_pct
    FROM analytics.daily_returns
    GROUP BY ticker
) USING (ticker);

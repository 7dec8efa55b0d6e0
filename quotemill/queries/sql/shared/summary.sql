-- One row per ticker of "bars": its figures for the whole period, and its last indicators.
WITH indicators AS ({{indicators}}), period AS (
    SELECT ticker, max(trade_date) AS last_date, arg_min(close, trade_date) AS first_close,
           max(high) AS top, min(low) AS bottom, avg(volume) AS mean_volume
    FROM bars GROUP BY ticker
)
SELECT period.ticker,
       round(printf('%.14e', close)::DECIMAL(38, 20), 2)::DOUBLE AS last_close,
       round(printf('%.14e', (close / nullif(first_close, 0) - 1) * 100)::DECIMAL(38, 20), 2)
           ::DOUBLE AS period_return_pct,
       daily_return_pct AS last_daily_return_pct,
       volatility_30d,
       round(printf('%.14e', top)::DECIMAL(38, 20), 2)::DOUBLE AS period_high,
       round(printf('%.14e', bottom)::DECIMAL(38, 20), 2)::DOUBLE AS period_low,
       round(printf('%.14e', mean_volume)::DECIMAL(38, 18), 0)::DOUBLE AS avg_volume,
       last_date, ma_7, ma_30
FROM period JOIN indicators ON indicators.ticker = period.ticker AND trade_date = last_date

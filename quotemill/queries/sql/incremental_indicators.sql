WITH bars AS (
    SELECT ticker, trade_date, coalesce(staged.close, stored.close) AS close,
           staged.close IS NOT NULL AND staged.close IS DISTINCT FROM stored.close AS changed
    FROM staged_prices AS staged FULL JOIN daily_prices AS stored USING (ticker, trade_date)
    WHERE trade_date IS NOT NULL
)
SELECT ticker, trade_date, close, daily_return_pct, ma_7, ma_30, volatility_30d
FROM ({{indicators}})
QUALIFY bool_or(changed) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 30 PRECEDING)

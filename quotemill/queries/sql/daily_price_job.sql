WITH versions AS (
    SELECT * FROM ({{cleaned_runs}}) UNION ALL BY NAME SELECT * FROM daily_prices
), bars AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY run_date DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (ma_7, ma_30) FROM ({{summary}})

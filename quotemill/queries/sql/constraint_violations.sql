WITH keyed AS (
    SELECT 'price_downloads' AS table_name, [run_date::VARCHAR, ticker, price_date] AS key,
           close IS NULL AS no_close
    FROM price_downloads
    UNION ALL SELECT 'staged_prices', [ticker, trade_date::VARCHAR], close IS NULL FROM staged_prices
    UNION ALL SELECT 'daily_prices', [ticker, trade_date::VARCHAR], close IS NULL FROM daily_prices
    UNION ALL SELECT 'stored_candles', [ticker, minute_ts::VARCHAR], false FROM stored_candles
    UNION ALL SELECT 'stored_quotes', [ticker], false FROM stored_quotes
), numbered AS (
    SELECT *, list_count(key) = len(key) AS whole_key,
           row_number() OVER (PARTITION BY table_name, key) AS copy_no
    FROM keyed
), names AS (
    SELECT unnest(['price_downloads', 'staged_prices', 'daily_prices', 'stored_candles',
                   'stored_quotes']) AS table_name
)
SELECT table_name, count(copy_no) AS row_count,
       count(*) FILTER (no_close OR NOT whole_key) AS null_rows,
       count(*) FILTER (whole_key AND copy_no = 2) AS repeated_keys,
       count(*) FILTER (whole_key AND copy_no > 1) AS surplus_rows,
       null_rows = 0 AND repeated_keys = 0 AS passed
FROM names LEFT JOIN numbered USING (table_name)
GROUP BY table_name

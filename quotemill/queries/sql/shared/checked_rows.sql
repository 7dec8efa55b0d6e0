-- Every row of "raw" with its date and numbers read, and its first fault as "reason".
WITH numerals AS (
    SELECT * EXCLUDE (open, high, low, close, adj_close, volume),
           try_cast(regexp_extract(price_date, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS trade_date,
           regexp_extract(COLUMNS('^(open|high|low|close|adj_close|volume)$'),
                          '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
    FROM raw
), typed AS (
    SELECT * EXCLUDE (open, high, low, close, adj_close, volume),
           CASE WHEN try_cast(volume AS DECIMAL(38, 18)) % 1 = 0
                THEN try_cast(try_cast(volume AS DECIMAL(38, 18)) AS BIGINT) END AS shares,
           nullif(nullif(try_cast(COLUMNS('^(open|high|low|close|adj_close|volume)$') AS DOUBLE),
                         'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM numerals
)
SELECT *,
       CASE WHEN ticker IS NULL THEN 'no_ticker'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN close IS NULL THEN 'no_close'
            WHEN volume IS NOT NULL AND shares IS NULL THEN 'fractional_volume' END AS reason
FROM typed

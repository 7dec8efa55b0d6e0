WITH raw AS (
    SELECT * FROM ({{long_files}})
    WHERE file_id IN (
        SELECT file_id FROM ({{file_cells}})
        WHERE line_no = 2 AND column_no > 1
        GROUP BY file_id
        HAVING bool_or(cell = 'Close') AND bool_or(cell = 'Volume'))
), fresh AS (
    SELECT ticker, trade_date, open, high, low, close, adj_close, shares AS volume
    FROM ({{checked_rows}})
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT *, true AS loaded FROM fresh
UNION ALL
SELECT * EXCLUDE (ingested_at), false FROM daily_prices ANTI JOIN fresh USING (ticker, trade_date)

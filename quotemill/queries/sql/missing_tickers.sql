WITH headers AS (
    SELECT DISTINCT file_id, cell AS ticker, true AS delivered
    FROM ({{file_cells}}) WHERE line_no = 1 AND column_no > 1
)
SELECT file_id, ticker, count(delivered) OVER (PARTITION BY file_id) = 0 AS nothing_delivered
FROM ({{requested}}) LEFT JOIN headers USING (file_id, ticker)
QUALIFY delivered IS NULL

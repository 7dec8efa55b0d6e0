-- One row of text per date line and requested ticker that its file's header names.
WITH cells AS ({{file_cells}}), requested AS ({{requested}}), layout AS (
    SELECT names.file_id, ticker, fields.cell AS field, min(names.column_no) AS column_no
    FROM cells AS names
    JOIN requested ON requested.file_id = names.file_id AND ticker = names.cell
    LEFT JOIN (SELECT * FROM cells WHERE line_no = 2) AS fields
        ON fields.file_id = names.file_id AND fields.column_no = names.column_no
    WHERE names.line_no = 1 AND names.column_no > 1
    GROUP BY ALL
), dates AS (
    SELECT file_id, line_no, nullif(cell, '') AS price_date
    FROM cells WHERE line_no > 2 AND column_no = 1
)
SELECT file_id, line_no::INTEGER AS line_no, ticker, price_date,
       max(cell) FILTER (field = 'Open') AS open,
       max(cell) FILTER (field = 'High') AS high,
       max(cell) FILTER (field = 'Low') AS low,
       max(cell) FILTER (field = 'Close') AS close,
       max(cell) FILTER (field = 'Adj Close') AS adj_close,
       max(cell) FILTER (field = 'Volume') AS volume
FROM dates
JOIN layout USING (file_id)
LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (file_id, line_no, column_no)
GROUP BY ALL

WITH raw AS (SELECT * FROM price_downloads)
SELECT * FROM ({{checked_rows}})

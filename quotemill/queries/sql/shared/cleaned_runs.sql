-- Each run's last valid row per ticker and day.
SELECT run_date, ticker, trade_date, open, high, low, close, adj_close, shares AS volume
FROM ({{checked_downloads}})
WHERE reason IS NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY run_date, ticker, trade_date)

WITH judged AS (
    SELECT *,
           CASE WHEN reason IS NULL
                THEN max(row_id) OVER (PARTITION BY run_date, ticker, trade_date, reason)
           END AS kept_row_id
    FROM ({{checked_downloads}})
)
SELECT row_id, run_date, ticker, price_date, coalesce(reason, 'superseded') AS reason, kept_row_id
FROM judged
WHERE kept_row_id IS DISTINCT FROM row_id

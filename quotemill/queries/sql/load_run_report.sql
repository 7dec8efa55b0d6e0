WITH cleaned AS ({{cleaned_runs}}), inserted AS (
    SELECT min(run_date) AS run_date
    FROM cleaned ANTI JOIN daily_prices USING (ticker, trade_date)
    GROUP BY ticker, trade_date
), runs AS (
    SELECT run_date, count(*) AS rows_read, count(reason) AS rows_invalid,
           (SELECT count(*) FROM cleaned WHERE run_date = checked.run_date) AS rows_clean,
           (SELECT count(*) FROM inserted WHERE run_date = checked.run_date) AS rows_inserted
    FROM ({{checked_downloads}}) AS checked
    GROUP BY run_date
)
SELECT run_date, rows_read, rows_invalid, rows_read - rows_invalid - rows_clean AS rows_repeated,
       rows_clean, rows_inserted, rows_clean - rows_inserted AS rows_updated,
       if(rows_clean = 0, 'aborted', 'loaded') AS status
FROM runs

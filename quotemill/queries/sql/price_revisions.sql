WITH compared AS (
    SELECT ticker, trade_date, stored.close AS old_close, staged.close AS new_close,
           concat_ws(',',
               if(staged.open IS DISTINCT FROM stored.open, 'open', NULL),
               if(staged.high IS DISTINCT FROM stored.high, 'high', NULL),
               if(staged.low IS DISTINCT FROM stored.low, 'low', NULL),
               if(staged.close IS DISTINCT FROM stored.close, 'close', NULL),
               if(staged.adj_close IS DISTINCT FROM stored.adj_close, 'adj_close', NULL),
               if(staged.volume IS DISTINCT FROM stored.volume, 'volume', NULL)) AS differing
    FROM staged_prices AS staged LEFT JOIN daily_prices AS stored USING (ticker, trade_date)
    WHERE trade_date IS NOT NULL
)
SELECT ticker, trade_date, if(old_close IS NULL, 'inserted', 'revised') AS change_type,
       if(old_close IS NULL, NULL, differing) AS changed_fields, old_close, new_close
FROM compared
WHERE differing <> ''

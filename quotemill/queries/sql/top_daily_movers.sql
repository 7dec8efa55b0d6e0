SELECT trade_date, if(r > 0, 'gainer', 'loser') AS side,
       (row_number() OVER biggest_first)::INTEGER AS position, ticker, close, r AS return_pct
FROM ({{returns}})
WHERE r <> 0
WINDOW biggest_first AS (PARTITION BY trade_date, r > 0 ORDER BY abs(r) DESC, ticker)
QUALIFY row_number() OVER biggest_first <= 10

SELECT 'core.stock_prices' AS table_name,
       'ticker,trade_date,open,high,low,close,adj_close,volume,ingested_at' AS column_names,
       count(*) AS row_count, count(DISTINCT ticker) AS ticker_count
FROM daily_prices
UNION ALL
SELECT 'realtime.live_quotes', 'ticker,price,prev_price,change_pct,volume,quote_ts,updated_at',
       count(*), count(DISTINCT ticker)
FROM stored_quotes
UNION ALL
SELECT 'realtime.ohlc_1min', 'ticker,minute_ts,open,high,low,close,tick_count',
       count(*), count(DISTINCT ticker)
FROM stored_candles

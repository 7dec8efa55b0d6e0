SELECT quotes.ticker, rank() OVER (ORDER BY updated_at DESC NULLS FIRST) AS position,
       price, prev_price, change_pct, quotes.volume, quote_ts, updated_at,
       close AS prior_close, (price / nullif(close, 0) - 1) * 100 AS day_change_pct
FROM stored_quotes AS quotes
ASOF LEFT JOIN daily_prices AS bars ON bars.ticker = quotes.ticker AND quote_ts::DATE > trade_date

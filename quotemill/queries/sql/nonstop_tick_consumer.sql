SELECT candles.*, coalesce(fresh.price, stored.price) AS quote_price
FROM ({{merged_candles}}) AS candles
LEFT JOIN ({{last_quotes}}) AS fresh USING (ticker)
LEFT JOIN stored_quotes AS stored USING (ticker)

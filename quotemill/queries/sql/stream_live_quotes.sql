WITH fresh AS (
    SELECT latest.*, coalesce(price_before, stored.price, latest.price) AS prev_price
    FROM ({{last_quotes}}) AS latest LEFT JOIN stored_quotes AS stored USING (ticker)
)
SELECT ticker, price, prev_price,
       if(prev_price = 0, 0, printf('%.3f', (price / prev_price - 1) * 100)::DOUBLE) AS change_pct,
       volume, quote_ts
FROM fresh
UNION ALL
SELECT * EXCLUDE (updated_at) FROM stored_quotes ANTI JOIN fresh USING (ticker)

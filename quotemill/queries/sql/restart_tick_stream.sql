WITH totals AS (
    SELECT ticker, count(DISTINCT minute_ts) AS candles, count(*) AS tick_count,
           max(price) AS high, min(price) AS low
    FROM ({{live_ticks}})
    GROUP BY ticker
)
SELECT totals.*, price, coalesce(price_before, price) AS prev_price, quote_ts
FROM totals JOIN ({{last_quotes}}) USING (ticker)

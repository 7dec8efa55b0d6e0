WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
    FROM ({{correlations}}) WHERE correlation >= 0.6
), reachable AS (
    SELECT DISTINCT ticker, ticker AS reached FROM daily_prices
    UNION
    SELECT reachable.ticker, other FROM reachable JOIN links ON links.ticker = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reachable.ticker) AS link_count
FROM reachable
GROUP BY ticker

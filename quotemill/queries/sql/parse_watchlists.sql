WITH entries AS (
    SELECT list_id, generate_subscripts(cleaned, 1) AS place, unnest(cleaned) AS ticker
    FROM (SELECT list_id, {{ticker_list}} AS cleaned FROM watchlists)
)
SELECT list_id, place::INTEGER AS position, ticker,
       ticker IN (SELECT ticker FROM daily_prices) AS has_history
FROM entries

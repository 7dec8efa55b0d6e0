WITH quotes AS (
    SELECT * FROM ({{live_ticks}}) WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, msg_id DESC) = 1
), moves AS (
    SELECT quotes.ticker, event_time, (price / close - 1) * 100 AS move
    FROM quotes
    ASOF JOIN daily_prices AS bars ON bars.ticker = quotes.ticker AND event_time::DATE > trade_date
    WHERE close > 0
)
SELECT list_id, count(*) AS members_quoted, avg(move) AS move_pct, max(event_time) AS quote_ts
FROM ({{members}}) JOIN moves USING (ticker)
GROUP BY list_id

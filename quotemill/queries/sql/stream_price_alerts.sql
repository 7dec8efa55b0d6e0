WITH moves AS (
    SELECT live.ticker, event_time::DATE AS trade_date, msg_id, received_at, price,
           close AS prior_close, (price / close - 1) * 100 AS move_pct
    FROM ({{live_ticks}}) AS live
    ASOF JOIN daily_prices AS bars
        ON bars.ticker = live.ticker AND event_time::DATE > bars.trade_date
    WHERE price > 0 AND close > 0
)
SELECT ticker, trade_date, if(move_pct > 0, 'up', 'down') AS direction,
       msg_id, price, prior_close, move_pct
FROM moves
WHERE abs(move_pct) > 2
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date, direction ORDER BY received_at, msg_id) = 1

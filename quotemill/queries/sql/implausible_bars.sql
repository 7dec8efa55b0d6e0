WITH bars AS (
    SELECT 'daily_prices' AS table_name, ticker, trade_date::TIMESTAMP AS bar_ts,
           open, high, low, close, volume < 0 AS bad_size
    FROM daily_prices
    UNION ALL
    SELECT 'stored_candles', ticker, minute_ts, open, high, low, close, tick_count < 1
    FROM stored_candles
), findings AS (
    SELECT table_name, ticker, bar_ts, unnest([
        if(high < low, 'high_below_low', NULL),
        if(open > high OR open < low, 'open_outside', NULL),
        if(close > high OR close < low, 'close_outside', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'price_not_positive', NULL),
        if(bad_size, 'bad_size', NULL)]) AS rule
    FROM bars
)
SELECT * FROM findings WHERE rule IS NOT NULL

WITH timely AS (
    SELECT * FROM ({{live_ticks}}) WHERE price > 0 AND abs(epoch_us(received_at) - ts * 1000) <= 60e6
)
SELECT block.msg_id, block.ticker, block.price, block.volume,
       count(follower.msg_id) AS follower_count,
       (avg(follower.price) / block.price - 1) * 100 AS impact_pct
FROM timely AS block
LEFT JOIN timely AS follower
    ON follower.ticker = block.ticker AND follower.ts > block.ts AND follower.ts <= block.ts + 10000
WHERE block.volume >= 10000
GROUP BY block.msg_id, block.ticker, block.price, block.volume

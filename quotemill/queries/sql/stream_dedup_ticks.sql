SELECT first(msg_id ORDER BY received_at, msg_id) AS msg_id,
       ticker, price, coalesce(volume, 0) AS volume, ts
FROM ({{live_ticks}})
WHERE abs(epoch_us(received_at) - ts * 1000) <= 600e6
GROUP BY ALL

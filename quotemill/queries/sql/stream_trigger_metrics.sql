SELECT trigger_start, count(*) AS message_count, count(*) FILTER (status <> 'ok') AS rejected_count,
       count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT (ticker, ts - (ts % 60000 + 60000) % 60000)) FILTER (status = 'ok') AS candle_count,
       max(epoch_us(received_at) // 1000 - ts) AS max_delay_ms
FROM ({{messages}})
GROUP BY trigger_start

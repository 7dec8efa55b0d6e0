SELECT frame_id, position, ticker AS msg_key,
       json_object('ticker', ticker, 'price', price, 'volume', volume, 'ts', ts)::VARCHAR
           AS payload,
       ticker, price, volume, ts
FROM ({{feed_trades}})

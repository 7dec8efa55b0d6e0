SELECT msg_id, status, ticker, price, volume, event_time FROM ({{messages}})

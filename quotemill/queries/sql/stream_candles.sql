SELECT * FROM ({{merged_candles}})

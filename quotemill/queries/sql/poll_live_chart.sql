WITH polled AS (
    SELECT 'before' AS poll, * FROM stored_candles
    UNION ALL
    SELECT 'after', * FROM ({{merged_candles}})
), latest AS (
    SELECT * FROM polled WHERE ticker = 'QXAVEL'
    QUALIFY row_number() OVER (PARTITION BY poll ORDER BY minute_ts DESC) <= 60
)
SELECT poll, minute_ts,
       (row_number() OVER (PARTITION BY poll ORDER BY minute_ts))::INTEGER AS position, close
FROM latest

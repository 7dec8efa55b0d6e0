-- Every tick message with its status, and its values if that is 'ok'.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM tick_messages
), judged AS (
    SELECT *,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(j, '$.ticker') IS DISTINCT FROM 'VARCHAR' THEN 'bad_ticker'
                WHEN (json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) IS NOT TRUE
                    THEN 'bad_price'
                WHEN (json_type(j, '$.ts') LIKE '%BIGINT') IS NOT TRUE THEN 'bad_ts'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN j END AS tick
    FROM parsed
)
SELECT msg_id, received_at, time_bucket(INTERVAL 5 SECOND, received_at) AS trigger_start, status,
       tick ->> '$.ticker' AS ticker,
       (tick ->> '$.price')::DOUBLE AS price,
       CASE WHEN json_type(tick, '$.volume') LIKE '%BIGINT'
            THEN try_cast(tick ->> '$.volume' AS BIGINT) END AS volume,
       (tick ->> '$.ts')::BIGINT AS ts,
       try(epoch_ms(ts)) AS event_time,
       date_trunc('minute', event_time) AS minute_ts
FROM judged

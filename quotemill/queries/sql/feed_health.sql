WITH frames AS (
    SELECT *,
           (epoch_us(received_at) - lag(epoch_us(received_at)) OVER (ORDER BY received_at, frame_id))
               // 1000 AS silence
    FROM ({{frames}})
), usable AS (
    SELECT frame_id, count(*) AS good FROM ({{feed_trades}}) GROUP BY frame_id
)
SELECT date_trunc('minute', received_at) AS minute_ts,
       count(*) FILTER (kind = 'trade') AS trade_frames,
       count(*) FILTER (kind = 'ping') AS ping_frames,
       count(*) FILTER (kind = 'other') AS other_frames,
       count(*) FILTER (kind = 'malformed') AS malformed_frames,
       sum(coalesce(good, 0))::BIGINT AS good_trades,
       sum(coalesce(len(entries), 0) - coalesce(good, 0))::BIGINT AS bad_trades,
       max(coalesce(silence, 0)) AS longest_silence_ms
FROM frames LEFT JOIN usable USING (frame_id)
GROUP BY ALL

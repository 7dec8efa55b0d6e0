-- Every feed frame with its kind and, for a trade frame, its entries.
SELECT frame_id, received_at,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (j ->> '$.type') IN ('trade', 'ping') THEN j ->> '$.type'
            ELSE 'other' END AS kind,
       CASE WHEN kind = 'trade' AND json_type(j, '$.data') = 'ARRAY'
            THEN json_extract(j, '$.data[*]') END AS entries
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM feed_frames)

-- Every usable trade of the feed.
WITH entries AS (
    SELECT frame_id, received_at, unnest(entries) AS e, generate_subscripts(entries, 1) AS place
    FROM ({{frames}})
)
SELECT frame_id, place::INTEGER AS position, received_at, e ->> '$.s' AS ticker,
       printf('%.4f', try_cast(e ->> '$.p' AS DOUBLE))::DOUBLE AS price,
       CASE WHEN json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN trunc((e ->> '$.v')::DOUBLE)::BIGINT ELSE 0 END AS volume,
       try_cast(e ->> '$.t' AS BIGINT) AS ts
FROM entries
WHERE json_type(e, '$.s') = 'VARCHAR'
  AND json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(e, '$.t') LIKE '%BIGINT'

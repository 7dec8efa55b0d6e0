SELECT *,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN price IS NULL THEN 'no_price'
            WHEN ts IS NULL THEN 'no_ts' ELSE 'undatable' END AS reason
FROM ticks ANTI JOIN ({{complete_ticks}}) USING (tick_id)

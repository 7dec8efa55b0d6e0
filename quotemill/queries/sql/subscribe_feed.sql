WITH subscriptions AS (SELECT DISTINCT ticker, true AS followed FROM ({{members}}))
SELECT ticker, followed IS NOT NULL AS subscribed,
       count(ts) FILTER (followed) AS published, count(ts) FILTER (followed IS NULL) AS withheld,
       min(ts) FILTER (followed) AS first_ts, max(ts) FILTER (followed) AS last_ts
FROM subscriptions FULL JOIN ({{feed_trades}}) USING (ticker)
GROUP BY ALL

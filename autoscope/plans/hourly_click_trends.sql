-- The fifty most clicked items of every hour with titles; expects `c`, the accepted clicks.
SELECT hour, CAST(rank AS INTEGER) AS rank, r.item_id, m.title, clicks, users
FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY clicks DESC, item_id) AS rank
  FROM (SELECT date_trunc('hour', event_time) AS hour, item_id, count(*) AS clicks, count(DISTINCT user_id) AS users
        FROM c GROUP BY 1, 2) x
) r LEFT JOIN movies m ON m.item_id = r.item_id
WHERE rank <= 50

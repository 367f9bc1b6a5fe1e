-- The ten users with the most distinct rated items (ties to the smaller id).
WITH c AS (SELECT user_id, count(DISTINCT item_id) AS n FROM ratings GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n FROM c)
SELECT rank, user_id, n FROM r WHERE rank <= 10

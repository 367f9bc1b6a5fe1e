-- Items the most active user rated above 4, with title and raw genres.
WITH c AS (SELECT user_id, count(DISTINCT item_id) AS n FROM ratings GROUP BY user_id),
u AS (SELECT user_id FROM c ORDER BY n DESC, user_id LIMIT 1),
i AS (SELECT DISTINCT r.user_id, r.item_id FROM ratings r JOIN u ON r.user_id = u.user_id WHERE r.rating > 4)
SELECT i.user_id, i.item_id, m.title, m.genres FROM i LEFT JOIN movies m ON m.item_id = i.item_id

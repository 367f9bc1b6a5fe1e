-- The 50 most-rated items (ties to the smaller id) with their titles.
WITH c AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n FROM c)
SELECT r.rank, r.item_id, r.n, m.title FROM r LEFT JOIN movies m ON m.item_id = r.item_id WHERE r.rank <= 50

-- Per genre: catalogue items listing it, rating rows of those items and their mean rating.
WITH g AS (
  SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM movies
), g2 AS (SELECT * FROM g WHERE genre <> ''),
per_item AS (SELECT item_id, count(*) AS cnt, sum(rating) AS total FROM ratings GROUP BY item_id)
SELECT genre, count(*) AS items, coalesce(sum(cnt), 0) AS ratings, sum(total) / nullif(sum(cnt), 0) AS mean_rating
FROM g2 LEFT JOIN per_item p ON p.item_id = g2.item_id GROUP BY genre

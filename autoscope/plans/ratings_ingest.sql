-- Valid ratings (known user, known item, whole star 1-5), exact repeats collapsed.
SELECT DISTINCT r.user_id, r.item_id, r.rating, r.rated_at FROM ratings r
WHERE r.user_id IN (SELECT user_id FROM raters) AND r.item_id IN (SELECT item_id FROM movies)
  AND r.rating IN (1.0, 2.0, 3.0, 4.0, 5.0)

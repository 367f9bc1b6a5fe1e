-- Accepted click messages, one per (topic, partition, offset): JSON objects with integer userId and movieId,
-- or '<digits>_<digits>[_...]' text after trimming.
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", trim(value) AS v, "timestamp"
  FROM click_messages
), j AS (
  SELECT *, CASE WHEN starts_with(v, '{') AND json_valid(v) THEN v END AS jv FROM m
), k AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS jo FROM j
), d AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN is_obj THEN CASE WHEN json_type(jo, '$.userId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jo, '$.userId') AS BIGINT) END
              WHEN contains(v, '_') AND regexp_full_match(split_part(v, '_', 1), '[0-9]+') AND regexp_full_match(split_part(v, '_', 2), '[0-9]+')
              THEN TRY_CAST(split_part(v, '_', 1) AS BIGINT) END AS user_id,
         CASE WHEN is_obj THEN CASE WHEN json_type(jo, '$.movieId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jo, '$.movieId') AS BIGINT) END
              WHEN contains(v, '_') AND regexp_full_match(split_part(v, '_', 1), '[0-9]+') AND regexp_full_match(split_part(v, '_', 2), '[0-9]+')
              THEN TRY_CAST(split_part(v, '_', 2) AS BIGINT) END AS item_id
  FROM k
)
SELECT topic, "partition", "offset", user_id, item_id, "timestamp" AS event_time
FROM d WHERE user_id IS NOT NULL AND item_id IS NOT NULL

-- Mean-rating predictor on a key-hash hold-out (first 8 hex digits of md5('<user>_<item>') mod 5 = 0 is test).
WITH r AS (
  SELECT rating, (CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || '_' || CAST(item_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5) = 0 AS test
  FROM ratings
), m AS (SELECT avg(rating) AS mean FROM r WHERE NOT test)
SELECT (SELECT count(*) FROM r WHERE NOT test) AS n_train, (SELECT count(*) FROM r WHERE test) AS n_test, m.mean,
       (SELECT sqrt(avg((rating - m.mean) * (rating - m.mean))) FROM r WHERE test) AS baseline_rmse,
       (SELECT avg((rating - m.mean) * (rating - m.mean)) FROM r WHERE NOT test) AS reference_baseline
FROM m

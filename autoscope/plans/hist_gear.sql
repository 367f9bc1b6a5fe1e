-- Gear readings per position; gears 10 and 11 share the last bucket.
WITH b AS (SELECT CAST(g AS INTEGER) AS bucket FROM range(0, 11) AS r(g))
SELECT b.bucket, CAST(b.bucket AS DOUBLE) AS lo, CAST(b.bucket + 1 AS DOUBLE) AS hi, CAST(b.bucket AS VARCHAR) AS label,
       (SELECT count(*) FROM telemetry WHERE gearBox IS NOT NULL AND gearBox >= 0 AND gearBox <= 11
          AND least(gearBox, 10) = b.bucket) AS n
FROM b

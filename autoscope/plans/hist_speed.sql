-- Fixed-width histograms of valid speeds (below 250), widths 1.25, 2.5 and 5 from 0 up to 200; edges lo + k * width (stop excluded), last bucket closed.
SELECT b.width, b.bucket, b.lo, b.hi,
       (SELECT count(*) FROM telemetry
        WHERE carSpeed IS NOT NULL AND NOT isnan(carSpeed) AND carSpeed < 250
          AND carSpeed >= b.lo AND (carSpeed < b.hi OR (b.is_last AND carSpeed <= b.hi))) AS n
FROM (
  SELECT w.width, CAST(r.k AS INTEGER) AS bucket, CAST(0.0 AS DOUBLE) + r.k * w.width AS lo, CAST(0.0 AS DOUBLE) + (r.k + 1) * w.width AS hi,
         CAST(0.0 AS DOUBLE) + (r.k + 2) * w.width >= CAST(200.0 AS DOUBLE) AS is_last
  FROM (SELECT CAST(x AS DOUBLE) AS width FROM (VALUES (1.25), (2.5), (5.0)) AS v(x)) AS w, range(0, 100000) AS r(k)
  WHERE CAST(0.0 AS DOUBLE) + (r.k + 1) * w.width < CAST(200.0 AS DOUBLE)
) b

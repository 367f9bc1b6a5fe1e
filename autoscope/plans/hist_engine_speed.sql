-- Fixed-width histograms of engine speed, widths 100 to 400 from 0 up to 4000; edges lo + k * width (stop excluded), last bucket closed.
SELECT b.width, b.bucket, b.lo, b.hi,
       (SELECT count(*) FROM telemetry
        WHERE engineSpeed IS NOT NULL AND NOT isnan(engineSpeed) AND TRUE
          AND engineSpeed >= b.lo AND (engineSpeed < b.hi OR (b.is_last AND engineSpeed <= b.hi))) AS n
FROM (
  SELECT w.width, CAST(r.k AS INTEGER) AS bucket, CAST(0.0 AS DOUBLE) + r.k * w.width AS lo, CAST(0.0 AS DOUBLE) + (r.k + 1) * w.width AS hi,
         CAST(0.0 AS DOUBLE) + (r.k + 2) * w.width >= CAST(4000.0 AS DOUBLE) AS is_last
  FROM (SELECT CAST(x AS DOUBLE) AS width FROM (VALUES (100.0), (200.0), (300.0), (400.0)) AS v(x)) AS w, range(0, 100000) AS r(k)
  WHERE CAST(0.0 AS DOUBLE) + (r.k + 1) * w.width < CAST(4000.0 AS DOUBLE)
) b

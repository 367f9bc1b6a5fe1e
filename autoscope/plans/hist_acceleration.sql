-- Fixed-width histograms of acceleration, widths 0.2 to 0.5 from -8 up to 5; expects a relation `a` with `acc`.
SELECT b.width, b.bucket, b.lo, b.hi,
       (SELECT count(*) FROM a WHERE acc >= b.lo AND (acc < b.hi OR (b.is_last AND acc <= b.hi))) AS n
FROM (
  SELECT w.width, CAST(r.k AS INTEGER) AS bucket, CAST(-8.0 AS DOUBLE) + r.k * w.width AS lo, CAST(-8.0 AS DOUBLE) + (r.k + 1) * w.width AS hi,
         CAST(-8.0 AS DOUBLE) + (r.k + 2) * w.width >= CAST(5.0 AS DOUBLE) AS is_last
  FROM (SELECT CAST(x AS DOUBLE) AS width FROM (VALUES (0.2), (0.3), (0.4), (0.5)) AS v(x)) AS w, range(0, 100000) AS r(k)
  WHERE CAST(-8.0 AS DOUBLE) + (r.k + 1) * w.width < CAST(5.0 AS DOUBLE)
) b

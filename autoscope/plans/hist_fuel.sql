-- Fixed-width histograms of fuel consumption, widths 1 to 3 from 0 up to 21; edges lo + k * width (stop excluded), last bucket closed.
SELECT b.width, b.bucket, b.lo, b.hi,
       (SELECT count(*) FROM telemetry
        WHERE meterInstantaneousFuelConsumption IS NOT NULL AND NOT isnan(meterInstantaneousFuelConsumption) AND TRUE
          AND meterInstantaneousFuelConsumption >= b.lo AND (meterInstantaneousFuelConsumption < b.hi OR (b.is_last AND meterInstantaneousFuelConsumption <= b.hi))) AS n
FROM (
  SELECT w.width, CAST(r.k AS INTEGER) AS bucket, CAST(0.0 AS DOUBLE) + r.k * w.width AS lo, CAST(0.0 AS DOUBLE) + (r.k + 1) * w.width AS hi,
         CAST(0.0 AS DOUBLE) + (r.k + 2) * w.width >= CAST(21.0 AS DOUBLE) AS is_last
  FROM (SELECT CAST(x AS DOUBLE) AS width FROM (VALUES (1.0), (1.5), (2.0), (2.5), (3.0)) AS v(x)) AS w, range(0, 100000) AS r(k)
  WHERE CAST(0.0 AS DOUBLE) + (r.k + 1) * w.width < CAST(21.0 AS DOUBLE)
) b

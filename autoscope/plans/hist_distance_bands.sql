-- Counts of `distance_km` in labelled distance bands; expects a relation `d`.
SELECT b.bucket, b.lo, b.hi, b.label,
       (SELECT count(*) FROM d WHERE distance_km >= b.lo AND (distance_km < b.hi OR (b.bucket = 8 AND distance_km <= b.hi))) AS n
FROM (VALUES (0, 0.0, 0.5, '0-0.5km'), (1, 0.5, 1.0, '0.5-1km'), (2, 1.0, 2.0, '1-2km'), (3, 2.0, 5.0, '2-5km'),
             (4, 5.0, 10.0, '5-10km'), (5, 10.0, 20.0, '10-20km'), (6, 20.0, 50.0, '20-50km'),
             (7, 50.0, 100.0, '50-100km'), (8, 100.0, 4000.0, '>100km')) AS b(bucket, lo, hi, label)

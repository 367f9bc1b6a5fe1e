-- Trip counts per duration band; expects a relation `trips` with a `minutes` column.
SELECT b.bucket, b.lo, b.hi, b.label,
       (SELECT count(*) FROM trips
        WHERE minutes >= b.lo AND (minutes < b.hi OR (b.bucket = 7 AND minutes <= b.hi))) AS n
FROM (VALUES (0, 0.0, 1.0, '0-1min'), (1, 1.0, 5.0, '1-5min'), (2, 5.0, 10.0, '5-10min'),
             (3, 10.0, 30.0, '10-30min'), (4, 30.0, 60.0, '30-60min'), (5, 60.0, 120.0, '60-120min'),
             (6, 120.0, 300.0, '120-300min'), (7, 300.0, 3000.0, '>300min')) AS b(bucket, lo, hi, label)

-- Intake temperature in 10-degree buckets from 0 to 70 (the last bucket closed).
SELECT CAST(k AS INTEGER) AS bucket, k * 10.0 AS lo, (k + 1) * 10.0 AS hi,
       (SELECT count(*) FROM telemetry WHERE intakeTemperatureSize >= k * 10.0
          AND (intakeTemperatureSize < (k + 1) * 10.0 OR (k = 6 AND intakeTemperatureSize <= 70.0))) AS n
FROM range(0, 7) AS r(k)

-- Odometer spread per vehicle and UTC+8 day of `timestamp`.
SELECT vin, DATE '1970-01-01' + CAST((epoch_us("timestamp") + 28800000000) // 86400000000 AS INTEGER) AS day,
       (max(drivingCycleMileage) - min(drivingCycleMileage)) / 1000.0 AS distance_km
FROM telemetry WHERE "timestamp" IS NOT NULL AND drivingCycleMileage IS NOT NULL
GROUP BY 1, 2

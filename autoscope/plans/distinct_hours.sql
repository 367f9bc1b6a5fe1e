-- Hours of the day (UTC+8) present in `timestamp`.
SELECT DISTINCT CAST(((epoch_us("timestamp") + 28800000000) // 3600000000) % 24 AS INTEGER) AS hour
FROM telemetry WHERE "timestamp" IS NOT NULL

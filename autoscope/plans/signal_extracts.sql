-- Frames and vehicles per signal extract and UTC+8 day of ts.
WITH f AS (SELECT *, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS day FROM telemetry WHERE ts IS NOT NULL)
SELECT 'intake' AS metric, day, count(*) AS n, count(DISTINCT vin) AS vehicles FROM f WHERE intakeTemperatureSize IS NOT NULL GROUP BY day
UNION ALL SELECT 'fuel', day, count(*), count(DISTINCT vin) FROM f WHERE meterInstantaneousFuelConsumption IS NOT NULL GROUP BY day
UNION ALL SELECT 'speed', day, count(*), count(DISTINCT vin) FROM f WHERE carSpeed IS NOT NULL AND NOT isnan(carSpeed) AND carSpeed < 250 GROUP BY day
UNION ALL SELECT 'engine', day, count(*), count(DISTINCT vin) FROM f WHERE engineSpeed IS NOT NULL GROUP BY day
UNION ALL SELECT 'gear', day, count(*), count(DISTINCT vin) FROM f WHERE gearBox IS NOT NULL GROUP BY day
UNION ALL SELECT 'coolant', day, count(*), count(DISTINCT vin) FROM f WHERE coolWaterTemp IS NOT NULL OR lat IS NOT NULL GROUP BY day

-- Acceleration samples of the ten smallest vehicle ids; expects `a` (acceleration samples).
SELECT vin, ts, carSpeed, acc FROM a WHERE vin IN (SELECT DISTINCT vin FROM telemetry ORDER BY vin LIMIT 10)

-- Count, mean, min and max of the three engine signals over frames carrying all three.
WITH f AS (
  SELECT engineSpeed AS e, meterInstantaneousFuelConsumption AS u, intakeTemperatureSize AS t FROM telemetry
  WHERE engineSpeed IS NOT NULL AND NOT isnan(engineSpeed)
    AND meterInstantaneousFuelConsumption IS NOT NULL AND NOT isnan(meterInstantaneousFuelConsumption)
    AND intakeTemperatureSize IS NOT NULL AND NOT isnan(intakeTemperatureSize)
)
SELECT 'engineSpeed' AS signal, count(e) AS n, avg(e) AS mean, min(e) AS min, max(e) AS max FROM f
UNION ALL SELECT 'meterInstantaneousFuelConsumption', count(u), avg(u), min(u), max(u) FROM f
UNION ALL SELECT 'intakeTemperatureSize', count(t), avg(t), min(t), max(t) FROM f

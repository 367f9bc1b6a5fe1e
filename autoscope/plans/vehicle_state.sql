-- The last known value of every signal of each vehicle; of several at one time, the largest.
WITH f AS (SELECT * FROM telemetry WHERE ts IS NOT NULL),
p AS (SELECT vin, lat, lon FROM f WHERE lat IS NOT NULL AND lon IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC, lat DESC, lon DESC) = 1),
s AS (
  SELECT vin,
    arg_max(carSpeed, (ts, carSpeed)) FILTER (WHERE NOT isnan(carSpeed) AND carSpeed < 250) AS carSpeed,
    arg_max(intakeTemperatureSize, (ts, intakeTemperatureSize))
      FILTER (WHERE NOT isnan(intakeTemperatureSize)) AS intakeTemperatureSize,
    arg_max(meterInstantaneousFuelConsumption, (ts, meterInstantaneousFuelConsumption))
      FILTER (WHERE NOT isnan(meterInstantaneousFuelConsumption)) AS meterInstantaneousFuelConsumption,
    arg_max(drivingCycleMileage, (ts, drivingCycleMileage))
      FILTER (WHERE NOT isnan(drivingCycleMileage)) AS drivingCycleMileage,
    arg_max(drivingCycleFlag, (ts, drivingCycleFlag)) FILTER (WHERE drivingCycleFlag IS NOT NULL) AS drivingCycleFlag,
    arg_max(engineSpeed, (ts, engineSpeed)) FILTER (WHERE NOT isnan(engineSpeed)) AS engineSpeed,
    arg_max(gearBox, (ts, gearBox)) FILTER (WHERE gearBox IS NOT NULL) AS gearBox,
    arg_max(coolWaterTemp, (ts, coolWaterTemp)) FILTER (WHERE NOT isnan(coolWaterTemp)) AS coolWaterTemp
  FROM f GROUP BY vin
)
SELECT v.vin, v.last_ts, p.lat, p.lon, carSpeed, intakeTemperatureSize, meterInstantaneousFuelConsumption,
       drivingCycleMileage, drivingCycleFlag, engineSpeed, gearBox, coolWaterTemp
FROM (SELECT vin, max(ts) AS last_ts FROM telemetry GROUP BY vin) v
LEFT JOIN s ON s.vin IS NOT DISTINCT FROM v.vin LEFT JOIN p ON p.vin IS NOT DISTINCT FROM v.vin

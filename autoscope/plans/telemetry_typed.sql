-- Typed telemetry; the odometer truncated to whole metres and converted to km.
SELECT vin, ts, "timestamp", lat, lon, carSpeed, intakeTemperatureSize, meterInstantaneousFuelConsumption,
       trunc(drivingCycleMileage) / 1000.0 AS drivingCycleMileage, drivingCycleFlag, engineSpeed, gearBox, coolWaterTemp
FROM telemetry

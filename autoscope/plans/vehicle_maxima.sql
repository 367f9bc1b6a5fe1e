-- Latest sample time and highest odometer (km) per vehicle over all frames.
SELECT vin, max(ts) AS max_ts, max(drivingCycleMileage) / 1000.0 AS max_km FROM telemetry GROUP BY vin

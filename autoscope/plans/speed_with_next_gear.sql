-- Each speed frame with the gear of the vehicle's next speed-or-gear frame (0 after the last).
WITH f AS (
  SELECT vin, ts, carSpeed, gearBox,
         lead(gearBox) OVER w AS ng, lead(1) OVER w AS has_next
  FROM telemetry WHERE ts IS NOT NULL AND (carSpeed IS NOT NULL OR gearBox IS NOT NULL)
  WINDOW w AS (PARTITION BY vin ORDER BY ts, carSpeed NULLS FIRST, gearBox NULLS FIRST)
)
SELECT vin, ts, carSpeed, CASE WHEN has_next IS NULL THEN 0 ELSE ng END AS gear FROM f WHERE carSpeed IS NOT NULL

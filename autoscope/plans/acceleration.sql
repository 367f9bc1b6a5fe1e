-- Acceleration between consecutive valid speed frames of each vehicle (m/s^2).
WITH v AS (
  SELECT vin, ts, carSpeed,
         lag(ts) OVER w AS pts, lag(carSpeed) OVER w AS psp
  FROM telemetry
  WHERE ts IS NOT NULL AND carSpeed IS NOT NULL AND NOT isnan(carSpeed) AND carSpeed < 250
  WINDOW w AS (PARTITION BY vin ORDER BY ts, carSpeed)
), a AS (
  SELECT vin, ts, carSpeed, (carSpeed - psp) / nullif(CAST(ts - pts AS DOUBLE), 0) * 1000 / 3.6 AS acc
  FROM v WHERE pts IS NOT NULL
)
SELECT vin, ts, carSpeed, acc FROM a WHERE acc BETWEEN -8 AND 5

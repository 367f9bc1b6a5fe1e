-- Trips from driving-flag frames alone; the last trip closes at the vehicle's latest frame.
WITH a AS (
  SELECT vin, ts, lag(ts) OVER (PARTITION BY vin ORDER BY ts) AS pts
  FROM telemetry WHERE ts IS NOT NULL AND drivingCycleFlag IS NOT NULL AND drivingCycleFlag <> 0
), g AS (
  SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 300000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY vin ORDER BY ts ROWS UNBOUNDED PRECEDING) AS trip
  FROM a
), t AS (
  SELECT vin, trip, min(ts) AS start_ts, max(ts) AS last_ts,
         trip = max(trip) OVER (PARTITION BY vin) AS is_last
  FROM g GROUP BY vin, trip
)
SELECT t.vin, start_ts, CASE WHEN is_last THEN m.max_ts ELSE last_ts END AS end_ts
FROM t JOIN (SELECT vin, max(ts) AS max_ts FROM telemetry GROUP BY vin) m ON t.vin = m.vin

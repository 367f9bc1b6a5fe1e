-- Mean acceleration over the valid speed frames strictly inside each flag trip; expects a relation `t`
-- (vin, start_ts, end_ts). The series restarts per trip.
SELECT t.vin, t.start_ts, t.end_ts, count(k.acc) AS samples, avg(k.acc) AS mean_acc
FROM t LEFT JOIN (
  SELECT vin, start_ts, acc FROM (
    SELECT vin, start_ts, (carSpeed - psp) / nullif(CAST(ts - pts AS DOUBLE), 0) * 1000 / 3.6 AS acc
    FROM (
      SELECT i.*, lag(ts) OVER w AS pts, lag(carSpeed) OVER w AS psp
      FROM (
        SELECT t2.vin, t2.start_ts, v.ts, v.carSpeed
        FROM t AS t2 JOIN telemetry v ON v.vin = t2.vin AND v.ts > t2.start_ts AND v.ts < t2.end_ts
        WHERE v.ts IS NOT NULL AND v.carSpeed IS NOT NULL AND NOT isnan(v.carSpeed) AND v.carSpeed < 250
      ) i
      WINDOW w AS (PARTITION BY vin, start_ts ORDER BY ts, carSpeed)
    ) l WHERE pts IS NOT NULL
  ) a WHERE acc BETWEEN -8 AND 5
) k ON k.vin = t.vin AND k.start_ts = t.start_ts
GROUP BY t.vin, t.start_ts, t.end_ts

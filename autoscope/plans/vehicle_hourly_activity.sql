-- Frames, distinct vehicles and mean valid speed per UTC+8 (year, month, day, hour) of `timestamp`.
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, count(*) AS frames, count(DISTINCT vin) AS vehicles,
       avg(carSpeed) FILTER (WHERE NOT isnan(carSpeed) AND carSpeed < 250) AS mean_speed
FROM (SELECT make_timestamp(epoch_us("timestamp") + 28800000000) AS t, vin, carSpeed FROM telemetry) x
GROUP BY 1, 2, 3, 4

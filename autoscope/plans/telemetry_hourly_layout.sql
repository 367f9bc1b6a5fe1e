-- Frames per UTC+8 (year, month, day, hour) of `timestamp`; null times form their own group.
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, count(*) AS n
FROM (SELECT make_timestamp(epoch_us("timestamp") + 28800000000) AS t FROM telemetry) x
GROUP BY 1, 2, 3, 4

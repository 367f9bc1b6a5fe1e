-- Mean position per vehicle over located frames, coordinates rounded to 6 places first.
SELECT vin, count(*) AS n, avg(round(lon, 6)) AS lon, avg(round(lat, 6)) AS lat
FROM telemetry WHERE lat IS NOT NULL GROUP BY vin

-- Per vehicle: trips, minutes, km and the longest trip; expects a relation `trips`.
SELECT vin, count(*) AS trips, sum(minutes) AS minutes, sum(distance_km) AS distance_km, max(distance_km) AS longest_km
FROM trips GROUP BY vin

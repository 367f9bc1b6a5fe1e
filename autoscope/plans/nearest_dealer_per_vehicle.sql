-- The dealer nearest to each vehicle's mean position (c), by great-circle distance; the smaller id wins a tie.
WITH pairs AS (
  SELECT c.vin, s.id, 2 * 6371 * asin(sqrt(least(1,
      sin(radians(s.lat - c.lat) / 2) ** 2
      + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - c.lon) / 2) ** 2))) AS km
  FROM c JOIN shops s ON s.is4S
),
best AS (SELECT vin, id, km FROM pairs QUALIFY row_number() OVER (PARTITION BY vin ORDER BY km, id) = 1)
SELECT c.vin, c.lat, c.lon, best.id AS dealer_id, best.km AS distance_km
FROM c LEFT JOIN best USING (vin)
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL

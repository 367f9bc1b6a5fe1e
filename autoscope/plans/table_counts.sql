-- Headline counts over ratings and telemetry.
SELECT (SELECT count(*) FROM ratings) AS ratings,
       (SELECT count(DISTINCT user_id) FROM ratings) AS users,
       (SELECT count(DISTINCT item_id) FROM ratings) AS items,
       (SELECT count(DISTINCT vin) FROM telemetry WHERE lat IS NOT NULL) AS located_vehicles

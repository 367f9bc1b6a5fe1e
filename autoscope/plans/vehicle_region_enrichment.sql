-- Mean position per located vehicle, region from the latest good geocoding answer for its 0.1-degree cell,
-- and the latest good temperature for that area (ties to the higher value).
WITH c AS (
  SELECT vin, avg(round(lon, 6)) AS lon, avg(round(lat, 6)) AS lat FROM telemetry WHERE lat IS NOT NULL GROUP BY vin
), cc AS (
  SELECT *, printf('%.1f,%.1f', round(lon, 1), round(lat, 1)) AS cell FROM c
), g AS (
  SELECT service, request, fetched_at,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
  FROM geo_responses
), ok AS (
  SELECT * FROM g WHERE b IS NOT NULL AND json_type(b, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND json_extract_string(b, '$.status') = '1'
), rg AS (
  SELECT request AS cell, arg_max({
      'p': CASE WHEN json_type(b, '$.regeocode.addressComponent.province') = 'VARCHAR' THEN json_extract_string(b, '$.regeocode.addressComponent.province') END,
      'c': CASE WHEN json_type(b, '$.regeocode.addressComponent.city') = 'VARCHAR' THEN json_extract_string(b, '$.regeocode.addressComponent.city') END,
      'a': CASE WHEN json_type(b, '$.regeocode.addressComponent.adcode') = 'VARCHAR' THEN json_extract_string(b, '$.regeocode.addressComponent.adcode') END
    }, fetched_at) AS r
  FROM ok WHERE service = 'regeo' GROUP BY request
), wt AS (
  SELECT request AS adcode, arg_max(temp, {'f': fetched_at, 't': temp}) AS temperature
  FROM (
    SELECT request, fetched_at, TRY_CAST(trim(json_extract_string(b, '$.lives[0].temperature')) AS DOUBLE) AS temp
    FROM ok WHERE service = 'weather' AND json_type(b, '$.lives[0].temperature') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  ) x WHERE temp IS NOT NULL GROUP BY request
)
SELECT cc.vin, cc.lat, cc.lon, rg.r.p AS province, rg.r.c AS city, rg.r.a AS adcode, wt.temperature
FROM cc LEFT JOIN rg ON rg.cell = cc.cell LEFT JOIN wt ON wt.adcode = rg.r.a

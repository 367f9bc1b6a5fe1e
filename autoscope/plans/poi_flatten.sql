-- One row per valid shop record of readable status-1 pages: id a non-empty string, location two numbers
-- 'lon,lat'; name trimmed; address and tel kept only when non-empty strings.
WITH p AS (
  SELECT request_id, adcode, query_kind, page, json_extract(body, '$.pois') AS pois
  FROM poi_pages
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.status') = '1'
    AND json_type(json_extract(CASE WHEN json_valid(body) THEN body END, '$.pois')) = 'ARRAY'
), e AS (
  SELECT request_id, adcode, query_kind, page, CAST(i AS INTEGER) AS pos, json_extract(pois, concat('$[', i, ']')) AS el
  FROM p, range(0, 100000) AS r(i)
  WHERE i < json_array_length(pois)
), f AS (
  SELECT *,
    CASE WHEN json_type(el, '$.id') = 'VARCHAR' THEN json_extract_string(el, '$.id') END AS id,
    CASE WHEN json_type(el, '$.location') = 'VARCHAR' THEN trim(json_extract_string(el, '$.location')) END AS loc
  FROM e
)
SELECT request_id, adcode, query_kind, page, pos, id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN trim(json_extract_string(el, '$.name')) END AS name,
       TRY_CAST(trim(split_part(loc, ',', 1)) AS DOUBLE) AS lon,
       TRY_CAST(trim(split_part(loc, ',', 2)) AS DOUBLE) AS lat,
       CASE WHEN json_type(el, '$.address') = 'VARCHAR' AND json_extract_string(el, '$.address') <> '' THEN json_extract_string(el, '$.address') END AS address,
       CASE WHEN json_type(el, '$.tel') = 'VARCHAR' AND json_extract_string(el, '$.tel') <> '' THEN json_extract_string(el, '$.tel') END AS tel
FROM f
WHERE id IS NOT NULL AND id <> ''
  AND regexp_full_match(loc, '\s*[-+]?(\d+\.?\d*|\.\d+)\s*,\s*[-+]?(\d+\.?\d*|\.\d+)\s*')

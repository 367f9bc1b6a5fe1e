-- Distinct suggested area codes (strings, trimmed, non-empty) of readable responses.
SELECT DISTINCT adcode FROM (
  SELECT trim(json_extract_string(el, '$.adcode')) AS adcode, json_type(el, '$.adcode') AS t
  FROM (
    SELECT json_extract(cities, concat('$[', i, ']')) AS el
    FROM (SELECT json_extract(b, '$.suggestion.cities') AS cities
          FROM (SELECT CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
                FROM poi_pages) x WHERE b IS NOT NULL) y,
         range(0, 100000) AS r(i)
    WHERE json_type(cities) = 'ARRAY' AND i < json_array_length(cities)
  ) z
) w WHERE t = 'VARCHAR' AND adcode <> ''

-- Type-search first records whose id is neither stored nor a new dealer; expects `s` (first-seen records).
SELECT id, name, lon, lat, false AS is4S, address, tel FROM s
WHERE query_kind = 'types' AND id NOT IN (SELECT id FROM shops)
  AND id NOT IN (SELECT id FROM s WHERE query_kind = 'keywords' AND id NOT IN (SELECT id FROM shops WHERE is4S))

-- Keyword-search first records whose id is not stored as a dealer; expects `s` (first-seen records).
SELECT id, name, lon, lat, true AS is4S, address, tel FROM s
WHERE query_kind = 'keywords' AND id NOT IN (SELECT id FROM shops WHERE is4S)

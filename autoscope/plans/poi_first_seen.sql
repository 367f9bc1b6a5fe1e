-- First record of each (search, id) in crawl order (fetched_at, request_id, pos); expects `f` (flattened records).
SELECT query_kind, id, r.request_id, r.name, r.lon, r.lat, r.address, r.tel
FROM (
  SELECT f.query_kind, f.id,
         arg_min({'request_id': f.request_id, 'name': f.name, 'lon': f.lon, 'lat': f.lat, 'address': f.address, 'tel': f.tel},
                 {'a': pp.fetched_at, 'b': f.request_id, 'c': f.pos}) AS r
  FROM f JOIN poi_pages pp ON pp.request_id = f.request_id
  GROUP BY f.query_kind, f.id
) g

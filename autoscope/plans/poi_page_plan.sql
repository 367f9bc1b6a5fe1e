-- Pages 1..max(1, ceil(count / 20)) per (area, search) from the latest good first page.
SELECT adcode, query_kind, CAST(pg AS INTEGER) AS page,
       CASE query_kind
         WHEN 'keywords' THEN 'keywords=4s店&types=&city=' || adcode || '&children=0&offset=20&page=' || pg || '&extensions=base'
         WHEN 'types' THEN 'keywords=&types=030000&city=' || adcode || '&children=0&offset=20&page=' || pg || '&extensions=base'
       END AS query
FROM (
  SELECT adcode, query_kind, arg_max(c, {'a': fetched_at, 'b': request_id}) AS c
  FROM (
    SELECT adcode, query_kind, fetched_at, request_id,
           CASE WHEN regexp_full_match(trim(coalesce(json_extract_string(b, '$.count'), '')), '[-+]?[0-9]+')
                     AND json_type(b, '$.count') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN CAST(trim(json_extract_string(b, '$.count')) AS BIGINT) END AS c
    FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
          FROM poi_pages) x
    WHERE page = 1 AND b IS NOT NULL AND json_extract_string(b, '$.status') = '1'
      AND json_type(b, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  ) y GROUP BY adcode, query_kind
) z, range(1, 100000) AS r(pg)
WHERE c IS NOT NULL AND pg <= greatest(1, CAST(ceil(c / 20.0) AS BIGINT))

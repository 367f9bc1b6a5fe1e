-- Planned page requests without a usable answer; expects `p`, the page plan, and `l`, the area-code list.
WITH a AS (
  SELECT adcode, query_kind, page, count(*) AS attempts,
         bool_or(coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                               AND json_type(body, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                               AND json_extract_string(body, '$.status') = '1' END, false)) AS done
  FROM poi_pages GROUP BY adcode, query_kind, page
), s AS (SELECT l.adcode, k.query_kind FROM l, (VALUES ('keywords'), ('types')) AS k(query_kind)),
w AS (
  SELECT p.adcode, p.query_kind, p.page FROM p JOIN s ON s.adcode = p.adcode AND s.query_kind = p.query_kind
  UNION ALL
  SELECT s.adcode, s.query_kind, 1 FROM s
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.adcode = s.adcode AND a.query_kind = s.query_kind AND a.page = 1 AND a.done)
)
SELECT w.adcode, w.query_kind, w.page,
       CASE w.query_kind
         WHEN 'keywords' THEN 'keywords=4s店&types=&city=' || w.adcode || '&children=0&offset=20&page=' || w.page || '&extensions=base'
         ELSE 'keywords=&types=030000&city=' || w.adcode || '&children=0&offset=20&page=' || w.page || '&extensions=base'
       END AS query,
       coalesce(a.attempts, 0) AS attempts
FROM w LEFT JOIN a ON a.adcode = w.adcode AND a.query_kind = w.query_kind AND a.page = w.page
WHERE NOT coalesce(a.done, false)

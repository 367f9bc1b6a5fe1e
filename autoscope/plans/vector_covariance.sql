-- Means and sample covariance of every pair of positions, over embeddings of 64 finite numbers.
WITH v AS (
  SELECT CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = 64
), p AS (SELECT unnest(range(64)) AS i)
SELECT CAST(a.i AS INT) AS i, CAST(b.i AS INT) AS j, count(e) AS n, avg(e[a.i + 1]) AS mean_i, avg(e[b.i + 1]) AS mean_j,
       covar_samp(e[a.i + 1], e[b.i + 1]) AS cov
FROM p a CROSS JOIN p b LEFT JOIN v ON true GROUP BY a.i, b.i

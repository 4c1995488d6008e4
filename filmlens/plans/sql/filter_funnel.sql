, steps AS (
  SELECT count(*) AS k1,
    count(*) FILTER (WHERE s1) AS k2, count(*) FILTER (WHERE s1 AND s2) AS k3,
    count(*) FILTER (WHERE s1 AND s2 AND s3) AS k4, count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4) AS k5,
    count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4 AND s5) AS k6,
    count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4 AND s5 AND s6) AS k7
  FROM (SELECT status = 'Released' AS s1, coalesce(release_date <> '', false) AS s2, title IS NOT NULL AS s3,
               coalesce(vote_count >= 10, false) AS s4, coalesce(budget, 0) > 10000 AS s5,
               coalesce(revenue, 0) > 10000 AS s6 FROM dedup)
)
SELECT * FROM (
  SELECT 1 AS step_no, 'loaded' AS step, k1 AS kept, 0 AS removed FROM steps UNION ALL
  SELECT 2, 'status', k2, k1 - k2 FROM steps UNION ALL
  SELECT 3, 'release_date', k3, k2 - k3 FROM steps UNION ALL
  SELECT 4, 'title', k4, k3 - k4 FROM steps UNION ALL
  SELECT 5, 'vote_count', k5, k4 - k5 FROM steps UNION ALL
  SELECT 6, 'budget', k6, k5 - k6 FROM steps UNION ALL
  SELECT 7, 'revenue', k7, k6 - k7 FROM steps)

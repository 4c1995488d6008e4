WITH res AS (
  SELECT p.pass = 'year' AS is_year, coalesce(p.year, 0) AS yr, p.page, p.fetched_at, p.request_id,
         u.pos, u.rec
  FROM discovery_pages p, LATERAL (SELECT unnest(generate_series(1, len(p.results))) AS pos,
                                          unnest(p.results) AS rec) u
  WHERE p.with_genres = 27 AND ((p.pass = 'year' AND p.year BETWEEN 1880 AND 2028) OR p.pass = 'sweep')
    AND list_contains(u.rec.genre_ids, 27)
), ranked AS (
  SELECT rec.id AS id, rec.title AS title, rec.release_date AS release_date,
         row_number() OVER (PARTITION BY rec.id ORDER BY is_year DESC,
           CASE WHEN is_year THEN yr END DESC, CASE WHEN is_year THEN page END DESC,
           CASE WHEN is_year THEN fetched_at END DESC, CASE WHEN is_year THEN request_id END DESC,
           CASE WHEN is_year THEN pos END DESC,
           page, fetched_at, request_id, pos) AS rn
  FROM res
)
SELECT r.id, r.title, r.release_date, coalesce(d.n, 0) AS fetches, coalesce(d.n, 0) > 0 AS detail_landed
FROM ranked r LEFT JOIN (SELECT id, count(*) AS n FROM film_details GROUP BY id) d ON d.id = r.id
WHERE r.rn = 1 AND r.id NOT IN (SELECT id FROM catalog_raw WHERE id IS NOT NULL)

-- Shared definitions: films (clean catalogue) and financials (with ROI, decade, tier) and film_genres.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM catalog_raw) WHERE rn = 1
), films AS (
  SELECT id, title, release_date, popularity, vote_average, vote_count, original_language, overview, genre_ids,
         coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue, runtime, production_companies,
         production_countries, spoken_languages, status
  FROM dedup
  WHERE status = 'Released' AND release_date IS NOT NULL AND release_date <> '' AND title IS NOT NULL
    AND vote_count >= 10
), financials AS (
  SELECT *,
    CAST(sign(revenue - budget) * ((abs(CAST(revenue AS HUGEINT) - budget) * 20000 + budget) // (2 * budget)) AS DOUBLE) / 100 AS roi,
    substr(release_date, 1, 3) || '0s' AS decade,
    CASE WHEN budget < 1000000 THEN 'micro' WHEN budget < 10000000 THEN 'low'
         WHEN budget < 50000000 THEN 'mid' ELSE 'wide' END AS budget_tier
  FROM films WHERE budget > 10000 AND revenue > 10000
), genre_names(gid, gname) AS (
  VALUES ('28', 'Action'), ('12', 'Adventure'), ('16', 'Animation'), ('35', 'Comedy'), ('80', 'Crime'),
         ('99', 'Documentary'), ('18', 'Drama'), ('10751', 'Family'), ('14', 'Fantasy'), ('36', 'History'),
         ('27', 'Horror'), ('10402', 'Music'), ('9648', 'Mystery'), ('10749', 'Romance'),
         ('878', 'Science Fiction'), ('53', 'Thriller'), ('10752', 'War'), ('37', 'Western')
), film_genres AS (
  SELECT f.id AS film_id, CAST(g.gid AS INTEGER) AS genre_id, g.gname AS genre_name
  FROM (SELECT id, trim(unnest(string_split(genre_ids, '|')), ' ') AS tok FROM films) f
  JOIN genre_names g ON g.gid = f.tok
)

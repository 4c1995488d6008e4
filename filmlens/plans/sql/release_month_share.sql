, ym AS (
  SELECT TRY_CAST(substr(release_date, 1, 4) AS INTEGER) AS y, TRY_CAST(substr(release_date, 6, 2) AS INTEGER) AS month
  FROM films WHERE regexp_full_match(substr(release_date, 1, 4), '[0-9]+')
    AND regexp_full_match(substr(release_date, 6, 2), '[0-9]+')
), c AS (
  SELECT y - y % 10 AS decade, month, count(*) AS films FROM ym
  WHERE y > 0 AND month BETWEEN 1 AND 12 GROUP BY 1, 2
)
SELECT decade, month, films, films / sum(films) OVER (PARTITION BY decade) AS share,
       films = max(films) OVER (PARTITION BY decade) AS is_peak
FROM c

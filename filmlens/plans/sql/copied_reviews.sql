WITH texts AS (
  SELECT trim(regexp_replace(lower(reviewText), '\s+', ' ', 'g')) AS text, * FROM rt_reviews WHERE reviewText IS NOT NULL
)
SELECT text, count(DISTINCT reviewId) AS reviews, count(DISTINCT criticName) AS critics, count(DISTINCT publicatioName) AS outlets, count(DISTINCT id) AS movies
FROM texts WHERE text <> '' GROUP BY text HAVING count(DISTINCT reviewId) > 1

, m AS (
  SELECT *, TRY_CAST(substr(release_date, 6, 2) AS INTEGER) AS month FROM financials
  WHERE regexp_full_match(substr(release_date, 6, 2), '[0-9]+')
)
SELECT 'raw' AS variant, month, count(*) AS films, avg(revenue) AS mean_revenue, avg(roi) AS mean_roi
FROM m WHERE month BETWEEN 1 AND 12 GROUP BY month
UNION ALL
SELECT 'adjusted', month, count(*), avg(revenue), avg(roi)
FROM m WHERE month BETWEEN 1 AND 12 AND roi <= 10000 GROUP BY month

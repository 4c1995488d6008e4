, f AS (
  SELECT id, decade, budget_tier, coalesce(try_cast(substr(release_date, 6, 2) AS INTEGER), 0) AS release_month, budget, revenue, roi FROM financials
), tagged AS (
  SELECT f.*, g.genre_name FROM f JOIN (SELECT DISTINCT film_id, genre_name FROM film_genres) g ON g.film_id = f.id
), every AS (
  SELECT decade, budget_tier, release_month, NULL AS genre_name, count(*) AS films, sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
         avg(roi) AS mean_roi, avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted
  FROM f GROUP BY CUBE (decade, budget_tier, release_month)
  UNION ALL
  SELECT decade, budget_tier, release_month, genre_name, count(*), sum(budget)::BIGINT, sum(revenue)::BIGINT, avg(roi), avg(roi) FILTER (WHERE roi <= 10000)
  FROM tagged GROUP BY genre_name, CUBE (decade, budget_tier, release_month)
)
SELECT * FROM every WHERE films > 0

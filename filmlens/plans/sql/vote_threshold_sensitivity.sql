, base AS (
  SELECT id, coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue, vote_count FROM dedup
  WHERE status = 'Released' AND release_date IS NOT NULL AND release_date <> '' AND title IS NOT NULL
), fin AS (
  SELECT *, CAST(sign(revenue - budget) * ((abs(CAST(revenue AS HUGEINT) - budget) * 20000 + budget) // (2 * budget)) AS DOUBLE) / 100 AS roi,
    CASE WHEN budget < 1000000 THEN 'micro' WHEN budget < 10000000 THEN 'low'
         WHEN budget < 50000000 THEN 'mid' ELSE 'wide' END AS budget_tier
  FROM base WHERE budget > 10000 AND revenue > 10000
), agg AS (
  SELECT f.floor, budget_tier, count(*) AS films, avg(roi) AS mean_roi,
         avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted
  FROM fin JOIN (VALUES (10), (25), (50), (100)) f(floor) ON fin.vote_count >= f.floor
  GROUP BY f.floor, budget_tier
)
SELECT CAST(floor AS INTEGER) AS floor, budget_tier, films, mean_roi, mean_roi_adjusted,
       CAST(row_number() OVER (PARTITION BY floor ORDER BY mean_roi_adjusted DESC NULLS LAST, budget_tier) AS INTEGER) AS tier_rank
FROM agg

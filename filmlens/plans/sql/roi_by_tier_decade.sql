SELECT budget_tier, decade, count(*) AS films, avg(roi) AS mean_roi,
       avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted, count(*) < 10 AS small_sample
FROM financials GROUP BY budget_tier, decade

SELECT budget_tier, count(*) AS films, avg(roi) AS mean_roi, avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted,
       count(*) FILTER (WHERE roi > 10000) AS unicorns, count(*) FILTER (WHERE roi < 0) AS losers,
       count(*) FILTER (WHERE roi > 1000) AS winners
FROM financials GROUP BY budget_tier

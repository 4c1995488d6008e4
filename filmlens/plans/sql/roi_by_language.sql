SELECT original_language, count(*) AS films, avg(roi) AS mean_roi,
       avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted, avg(revenue) AS mean_revenue,
       count(*) FILTER (WHERE roi < 0) AS losers
FROM financials GROUP BY original_language

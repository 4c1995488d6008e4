SELECT decade, films, mean_roi, mean_roi_adjusted,
       CAST(row_number() OVER (ORDER BY mean_roi DESC, decade) AS INTEGER) AS roi_rank
FROM (SELECT decade, count(*) AS films, avg(roi) AS mean_roi,
             avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted
      FROM financials GROUP BY decade)

SELECT budget_tier, genre_name, count(*) AS films, avg(roi) AS mean_roi,
       avg(roi) FILTER (WHERE roi <= 10000) AS mean_roi_adjusted
FROM financials f JOIN (SELECT DISTINCT film_id, genre_name FROM film_genres) g ON g.film_id = f.id
GROUP BY budget_tier, genre_name

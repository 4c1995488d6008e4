SELECT f.id, f.title, f.release_date,
       CASE WHEN regexp_full_match(substr(f.release_date, 6, 2), '[0-9]+') THEN CAST(substr(f.release_date, 6, 2) AS INTEGER) END AS release_month,
       f.budget, f.revenue, f.roi,
       coalesce((SELECT list_sort(list(g.genre_name)) FROM film_genres g WHERE g.film_id = f.id), []::VARCHAR[]) AS genres
FROM financials f WHERE f.roi > 10000

, fg AS (SELECT DISTINCT film_id, genre_name FROM film_genres WHERE genre_name <> 'Horror')
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS films,
       count(*) / any_value(n.na) AS share_of_a
FROM fg a JOIN fg b ON a.film_id = b.film_id AND a.genre_name < b.genre_name
JOIN (SELECT genre_name, count(*) AS na FROM fg GROUP BY genre_name) n ON n.genre_name = a.genre_name
GROUP BY a.genre_name, b.genre_name

SELECT genre_name, count(*) AS tags, count(*) / sum(count(*)) OVER () AS share
FROM film_genres WHERE genre_name <> 'Horror' GROUP BY genre_name

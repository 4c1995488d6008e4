, co AS (SELECT genre_name, count(*) AS n FROM film_genres WHERE genre_name <> 'Horror' GROUP BY genre_name),
t AS (SELECT (SELECT count(*) FROM film_genres) AS total_tags, (SELECT count(*) FROM films) AS films,
             (SELECT count(*) FROM film_genres WHERE genre_name <> 'Horror') AS cogenre_tags,
             (SELECT count(*) FROM films WHERE list_contains(list_transform(string_split(genre_ids, '|'), lambda x: trim(x, ' ')), '10770')) AS tv_movie_films,
             (SELECT coalesce(sum(n), 0) FROM (SELECT n FROM co ORDER BY n DESC, genre_name LIMIT 4)) AS top4)
SELECT total_tags, films, CASE WHEN films = 0 THEN NULL ELSE total_tags / films END AS tags_per_film,
       cogenre_tags, CASE WHEN films = 0 THEN NULL ELSE cogenre_tags / films END AS cogenres_per_film,
       tv_movie_films, CASE WHEN cogenre_tags = 0 THEN NULL ELSE top4 / cogenre_tags END AS top4_share
FROM t

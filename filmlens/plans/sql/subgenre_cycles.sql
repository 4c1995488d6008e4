, fy AS (
  SELECT id, CAST(substr(release_date, 1, 4) AS INTEGER) AS y FROM films
  WHERE regexp_full_match(substr(release_date, 1, 4), '[0-9]+')
), j AS (
  SELECT DISTINCT fy.id, fy.y - fy.y % 10 AS decade, g.genre_name
  FROM fy JOIN film_genres g ON g.film_id = fy.id WHERE fy.y > 0 AND g.genre_name <> 'Horror'
), dn AS (SELECT decade, count(DISTINCT id) AS dn FROM j GROUP BY decade),
ev AS (SELECT year - year % 10 AS decade, count(*) AS decade_events FROM cultural_timeline GROUP BY 1)
SELECT j.decade, j.genre_name, count(*) AS films, count(*) / any_value(dn.dn) AS decade_share,
       coalesce(any_value(ev.decade_events), 0) AS decade_events
FROM j JOIN dn ON dn.decade = j.decade LEFT JOIN ev ON ev.decade = j.decade
GROUP BY j.decade, j.genre_name

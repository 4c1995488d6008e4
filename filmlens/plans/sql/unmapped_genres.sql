WITH known(name) AS (
  VALUES ('action'), ('adventure'), ('animation'), ('comedy'), ('crime'), ('documentary'), ('drama'), ('family'),
         ('fantasy'), ('history'), ('horror'), ('music'), ('mystery'), ('romance'), ('sci-fi'), ('thriller'),
         ('war'), ('western')
), toks AS (
  SELECT 'imdb' AS source, regexp_replace(regexp_replace(unnest(string_split(genres, ',')), '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS token
  FROM imdb_basics WHERE genres IS NOT NULL
  UNION ALL
  SELECT 'rt', regexp_replace(regexp_replace(unnest(string_split(genre, ',')), '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g')
  FROM rt_movies WHERE genre IS NOT NULL
)
SELECT source, token, count(*) AS occurrences FROM toks
WHERE token <> '' AND token <> '\N' AND lower(token) NOT IN (SELECT name FROM known)
GROUP BY source, token

WITH r AS (SELECT * FROM catalog_raw)
SELECT 'popularity' AS column_name, min(popularity)::DOUBLE AS min_value, max(popularity)::DOUBLE AS max_value, NULL::INTEGER AS min_length, NULL::INTEGER AS max_length, count(*) FILTER (WHERE popularity IS NULL) AS nulls, count(*) FILTER (WHERE popularity = 0) AS sentinels FROM r
UNION ALL SELECT 'vote_average', min(vote_average)::DOUBLE, max(vote_average)::DOUBLE, NULL, NULL, count(*) FILTER (WHERE vote_average IS NULL), count(*) FILTER (WHERE vote_average = 0) FROM r
UNION ALL SELECT 'vote_count', min(vote_count)::DOUBLE, max(vote_count)::DOUBLE, NULL, NULL, count(*) FILTER (WHERE vote_count IS NULL), count(*) FILTER (WHERE vote_count = 0) FROM r
UNION ALL SELECT 'budget', min(budget)::DOUBLE, max(budget)::DOUBLE, NULL, NULL, count(*) FILTER (WHERE budget IS NULL), count(*) FILTER (WHERE budget = 0) FROM r
UNION ALL SELECT 'revenue', min(revenue)::DOUBLE, max(revenue)::DOUBLE, NULL, NULL, count(*) FILTER (WHERE revenue IS NULL), count(*) FILTER (WHERE revenue = 0) FROM r
UNION ALL SELECT 'runtime', min(runtime)::DOUBLE, max(runtime)::DOUBLE, NULL, NULL, count(*) FILTER (WHERE runtime IS NULL), count(*) FILTER (WHERE runtime = 0) FROM r
UNION ALL SELECT 'title', NULL, NULL, min(length(title))::INTEGER, max(length(title))::INTEGER, count(*) FILTER (WHERE title IS NULL), count(*) FILTER (WHERE title = '') FROM r
UNION ALL SELECT 'release_date', NULL, NULL, min(length(release_date))::INTEGER, max(length(release_date))::INTEGER, count(*) FILTER (WHERE release_date IS NULL), count(*) FILTER (WHERE release_date = '') FROM r
UNION ALL SELECT 'original_language', NULL, NULL, min(length(original_language))::INTEGER, max(length(original_language))::INTEGER, count(*) FILTER (WHERE original_language IS NULL), count(*) FILTER (WHERE original_language = 'xx') FROM r
UNION ALL SELECT 'overview', NULL, NULL, min(length(overview))::INTEGER, max(length(overview))::INTEGER, count(*) FILTER (WHERE overview IS NULL), count(*) FILTER (WHERE overview = '') FROM r

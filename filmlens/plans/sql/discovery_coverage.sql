SELECT year, count(*) AS pages, sum(coalesce(len(results), 0)) AS received, max(total_results) AS reported,
       CASE WHEN max(total_results) = 0 THEN NULL ELSE sum(coalesce(len(results), 0)) / max(total_results) END AS coverage,
       bool_or(total_pages >= 500) AS capped
FROM discovery_pages WHERE pass = 'year' AND with_genres = 27 GROUP BY year

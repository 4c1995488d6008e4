, t AS (SELECT * FROM financials WHERE budget_tier = 'micro'),
n AS (SELECT count(*) FILTER (WHERE roi > 1000) AS wn, count(*) FILTER (WHERE roi < 0) AS ln FROM t)
SELECT 'vote_average' AS metric, wn AS winners_films, ln AS losers_films,
  (SELECT avg(vote_average) FROM t WHERE roi > 1000) AS winners_mean, (SELECT avg(vote_average) FROM t WHERE roi < 0) AS losers_mean,
  (SELECT avg(vote_average) FROM t WHERE roi > 1000) - (SELECT avg(vote_average) FROM t WHERE roi < 0) AS gap FROM n
UNION ALL
SELECT 'vote_count', wn, ln, (SELECT avg(vote_count) FROM t WHERE roi > 1000), (SELECT avg(vote_count) FROM t WHERE roi < 0),
  (SELECT avg(vote_count) FROM t WHERE roi > 1000) - (SELECT avg(vote_count) FROM t WHERE roi < 0) FROM n
UNION ALL
SELECT 'runtime', wn, ln, (SELECT avg(runtime) FROM t WHERE roi > 1000), (SELECT avg(runtime) FROM t WHERE roi < 0),
  (SELECT avg(runtime) FROM t WHERE roi > 1000) - (SELECT avg(runtime) FROM t WHERE roi < 0) FROM n

SELECT budget_tier, count(*) AS films,
  count(*) FILTER (WHERE roi < 0) AS losers, count(*) FILTER (WHERE roi < 0) / count(*) AS loser_share,
  count(*) FILTER (WHERE roi > 1000) AS winners, count(*) FILTER (WHERE roi > 1000) / count(*) AS winner_share,
  count(*) FILTER (WHERE roi > 10000) AS unicorns, count(*) FILTER (WHERE roi > 10000) / count(*) AS unicorn_share
FROM financials GROUP BY budget_tier

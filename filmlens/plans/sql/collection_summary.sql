SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       min(release_date) FILTER (WHERE release_date <> '') AS earliest_date,
       max(release_date) FILTER (WHERE release_date <> '') AS latest_date,
       count(*) FILTER (WHERE coalesce(budget, 0) <> 0) AS with_budget,
       count(*) FILTER (WHERE coalesce(revenue, 0) <> 0) AS with_revenue
FROM catalog_raw

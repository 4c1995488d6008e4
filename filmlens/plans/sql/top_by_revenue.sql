SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id) AS INTEGER) AS rank, id, title, release_date, budget,
       revenue, roi, decade, budget_tier
FROM financials ORDER BY revenue DESC, id LIMIT 3

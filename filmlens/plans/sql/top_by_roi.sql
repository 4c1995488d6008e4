SELECT CAST(row_number() OVER (ORDER BY roi DESC, id) AS INTEGER) AS rank, id, title, release_date, budget,
       revenue, roi, decade, budget_tier
FROM financials ORDER BY roi DESC, id LIMIT 20

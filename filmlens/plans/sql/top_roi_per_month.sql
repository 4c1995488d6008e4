SELECT month, rank, id, title, roi, revenue, budget FROM (
  SELECT CAST(substr(release_date, 6, 2) AS INTEGER) AS month,
         CAST(row_number() OVER (PARTITION BY substr(release_date, 6, 2) ORDER BY roi DESC, id) AS INTEGER) AS rank,
         id, title, roi, revenue, budget
  FROM financials WHERE regexp_full_match(substr(release_date, 6, 2), '[0-9]+')
    AND CAST(substr(release_date, 6, 2) AS INTEGER) BETWEEN 1 AND 12)
WHERE rank <= 5

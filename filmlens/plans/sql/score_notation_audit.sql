WITH s AS (
  SELECT originalScore AS o, regexp_replace(originalScore, '^\s+|\s+$', '', 'g') AS t FROM rt_reviews
), p AS (
  SELECT o, t, string_split(t, '/') AS parts, regexp_replace(t, '[^0-9.]', '', 'g') AS digits FROM s
), v AS (
  SELECT o, t,
    CASE WHEN o IS NULL THEN 'null' WHEN t = '' THEN 'blank'
         WHEN t IN ('A+', 'A', 'A-', 'B+', 'B', 'B-', 'C+', 'C', 'C-', 'D+', 'D', 'D-', 'F') THEN 'grade'
         WHEN contains(t, '/') THEN 'fraction'
         WHEN regexp_full_match(t, '[0-9]*\.?[0-9]*') THEN 'number' ELSE 'other' END AS notation,
    CASE WHEN o IS NULL THEN NULL
         WHEN t IN ('A+', 'A', 'A-', 'B+', 'B', 'B-', 'C+', 'C', 'C-', 'D+', 'D', 'D-', 'F') THEN
           CASE t WHEN 'A+' THEN 100.0 WHEN 'A' THEN 95.0 WHEN 'A-' THEN 92.0 WHEN 'B+' THEN 88.0 WHEN 'B' THEN 85.0
                  WHEN 'B-' THEN 82.0 WHEN 'C+' THEN 78.0 WHEN 'C' THEN 75.0 WHEN 'C-' THEN 72.0 WHEN 'D+' THEN 68.0
                  WHEN 'D' THEN 65.0 WHEN 'D-' THEN 62.0 ELSE 30.0 END
         WHEN contains(t, '/') THEN
           CASE WHEN len(parts) = 2
                 AND regexp_full_match(trim(parts[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 AND regexp_full_match(trim(parts[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 AND CAST(trim(parts[2]) AS DOUBLE) <> 0
                THEN round_even(CAST(trim(parts[1]) AS DOUBLE) / CAST(trim(parts[2]) AS DOUBLE) * 100, 1) END
         WHEN regexp_full_match(digits, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(digits AS DOUBLE) <= 100
           THEN CAST(digits AS DOUBLE)
    END AS score
  FROM p
)
SELECT notation, count(*) AS rows, count(score) AS scored, avg(score) AS mean_score FROM v GROUP BY notation

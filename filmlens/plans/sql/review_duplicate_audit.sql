SELECT reviewId AS review_id, count(*) AS rows,
       count(DISTINCT (id, reviewId, creationDate, criticName, isTopCritic, originalScore, reviewState,
                       publicatioName, reviewText, scoreSentiment, reviewUrl)) AS distinct_rows,
       count(DISTINCT id) AS movies,
       count(DISTINCT (id, reviewId, creationDate, criticName, isTopCritic, originalScore, reviewState,
                       publicatioName, reviewText, scoreSentiment, reviewUrl)) > 1 AS edited
FROM rt_reviews GROUP BY reviewId HAVING count(*) > 1

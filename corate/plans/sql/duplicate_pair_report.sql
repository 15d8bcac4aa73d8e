SELECT user_id, business_id, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
       min(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS min_rating,
       max(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS max_rating
FROM train_ratings GROUP BY user_id, business_id HAVING count(*) > 1

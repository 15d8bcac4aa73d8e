WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
)
SELECT business_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM train GROUP BY business_id

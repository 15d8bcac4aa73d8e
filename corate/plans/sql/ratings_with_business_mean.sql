WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
)
SELECT user_id, business_id, rating, avg(rating) OVER (PARTITION BY business_id) AS business_mean FROM train

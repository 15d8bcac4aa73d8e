WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
)
SELECT user_id, business_id,
       (count(*) OVER (PARTITION BY user_id) * rating - sum(rating) OVER (PARTITION BY user_id))
         / count(*) OVER (PARTITION BY user_id) AS centered
FROM train

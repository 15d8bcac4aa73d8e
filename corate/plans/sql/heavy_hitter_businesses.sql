WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
)
SELECT business_id, count(*) / (SELECT count(*) FROM train) AS share
FROM train GROUP BY business_id HAVING count(*) / (SELECT count(*) FROM train) >= 0.01

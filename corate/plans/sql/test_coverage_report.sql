WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
),
classed AS (
    SELECT t.user_id, t.business_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM train r WHERE r.user_id = t.user_id) THEN 'cold_user'
                WHEN NOT EXISTS (SELECT 1 FROM train r WHERE r.business_id = t.business_id) THEN 'cold_item'
                WHEN EXISTS (SELECT 1 FROM train r WHERE r.user_id = t.user_id AND r.business_id = t.business_id) THEN 'seen_pair'
                ELSE 'warm' END AS class
    FROM test_ratings t
)
SELECT class, count(*) AS rows, count(DISTINCT (user_id, business_id)) AS pairs FROM classed GROUP BY class

WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
),
req AS (SELECT DISTINCT user_id, business_id FROM test_ratings)
SELECT q.user_id, q.business_id,
       (SELECT count(*) FROM train r WHERE r.business_id = q.business_id) AS candidate_users,
       (SELECT count(*) FROM train r WHERE r.user_id = q.user_id AND r.business_id <> q.business_id) AS history_items
FROM req q

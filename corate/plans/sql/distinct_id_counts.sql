WITH tr AS (SELECT user_id, business_id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
ids AS (
    SELECT 'train' AS source, 'user' AS kind, user_id AS id FROM tr
    UNION ALL SELECT 'train', 'business', business_id FROM tr
    UNION ALL SELECT 'test', 'user', user_id FROM test_ratings
    UNION ALL SELECT 'test', 'business', business_id FROM test_ratings
    UNION ALL SELECT 'both', 'user', user_id FROM tr
    UNION ALL SELECT 'both', 'business', business_id FROM tr
    UNION ALL SELECT 'both', 'user', user_id FROM test_ratings
    UNION ALL SELECT 'both', 'business', business_id FROM test_ratings
)
SELECT source, kind, count(DISTINCT id) AS n_distinct FROM ids GROUP BY source, kind

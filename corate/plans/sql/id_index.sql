WITH ids AS (
    SELECT 'user' AS kind, user_id AS id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
    UNION SELECT 'business', business_id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
    UNION SELECT 'user', user_id FROM test_ratings
    UNION SELECT 'business', business_id FROM test_ratings
)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INTEGER) AS idx FROM ids

WITH ids AS (
    SELECT 'user' AS kind, user_id AS id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
    UNION SELECT 'business', business_id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
    UNION SELECT 'user', user_id FROM test_ratings
    UNION SELECT 'business', business_id FROM test_ratings
),
ix AS (SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INTEGER) AS idx FROM ids)
SELECT u.idx AS user_idx, b.idx AS business_idx, t.rating
FROM train_ratings t
JOIN ix u ON u.kind = 'user' AND u.id = t.user_id
JOIN ix b ON b.kind = 'business' AND b.id = t.business_id
WHERE t.rating IS NOT NULL AND NOT isnan(t.rating)

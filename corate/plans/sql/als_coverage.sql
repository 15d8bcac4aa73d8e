WITH tr AS (SELECT user_id, business_id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT user_id, business_id, count(*) AS n FROM test_ratings t
WHERE user_id IN (SELECT user_id FROM tr) AND business_id IN (SELECT business_id FROM tr)
GROUP BY user_id, business_id

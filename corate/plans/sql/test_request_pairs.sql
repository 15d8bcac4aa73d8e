SELECT user_id, business_id, count(*) AS n FROM test_ratings GROUP BY user_id, business_id

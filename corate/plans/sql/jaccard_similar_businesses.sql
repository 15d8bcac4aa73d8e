WITH m AS (
    SELECT DISTINCT business_id, user_id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
),
sizes AS (SELECT business_id, count(*) AS size FROM m GROUP BY business_id),
shared AS (
    SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS n
    FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY a.business_id, b.business_id
)
SELECT b1 AS business_id_1, b2 AS business_id_2, n / (s1.size + s2.size - n) AS similarity
FROM shared JOIN sizes s1 ON s1.business_id = b1 JOIN sizes s2 ON s2.business_id = b2
WHERE n / (s1.size + s2.size - n) >= 0.5

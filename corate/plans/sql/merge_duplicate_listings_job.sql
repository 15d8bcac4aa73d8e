WITH RECURSIVE m AS (
    SELECT DISTINCT business_id, user_id FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
),
sizes AS (SELECT business_id, count(*) AS size FROM m GROUP BY business_id),
shared AS (
    SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS n
    FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY a.business_id, b.business_id
),
linked AS (
    SELECT b1 AS business_id_1, b2 AS business_id_2, n / (s1.size + s2.size - n) AS similarity
    FROM shared JOIN sizes s1 ON s1.business_id = b1 JOIN sizes s2 ON s2.business_id = b2
    WHERE n / (s1.size + s2.size - n) >= 0.5
),
both_ways AS (
    SELECT business_id_1 AS a, business_id_2 AS b FROM linked
    UNION ALL
    SELECT business_id_2, business_id_1 FROM linked
),
reached AS (
    SELECT a, b FROM both_ways
    UNION
    SELECT r.a, e.b FROM reached r JOIN both_ways e ON e.a = r.b
),
groups AS (SELECT a AS business_id, least(a, min(b)) AS group_id FROM reached GROUP BY a),
train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
)
SELECT user_id, coalesce(group_id, t.business_id) AS business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
FROM train t LEFT JOIN groups g ON g.business_id = t.business_id
GROUP BY user_id, coalesce(group_id, t.business_id)

WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
),
needed AS (
    SELECT least(q.business_id, h.business_id) AS b1, greatest(q.business_id, h.business_id) AS b2, count(*) AS n_requests
    FROM (SELECT DISTINCT user_id, business_id FROM test_ratings) q
    JOIN train h ON h.user_id = q.user_id AND h.business_id <> q.business_id
    WHERE q.business_id IN (SELECT business_id FROM train)
    GROUP BY 1, 2
),
co AS (
    SELECT a.business_id AS b1, b.business_id AS b2, a.rating AS r1, b.rating AS r2,
           row_number() OVER (PARTITION BY a.business_id, b.business_id ORDER BY a.user_id) AS rn
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id
),
sims AS (
    SELECT b1, b2, count(*) AS n_common, sum(r1 * r2) FILTER (WHERE rn <= 4000) AS dot,
           sum(r1 * r1) FILTER (WHERE rn <= 4000) AS norm1, sum(r2 * r2) FILTER (WHERE rn <= 4000) AS norm2
    FROM co GROUP BY b1, b2
)
SELECT b1 AS business_id_1, b2 AS business_id_2,
       CASE WHEN coalesce(dot, 0) = 0 THEN 0.0 ELSE least(dot / sqrt(norm1 * norm2), 1.0) END AS similarity,
       coalesce(n_common, 0) AS n_common, n_requests
FROM needed LEFT JOIN sims USING (b1, b2)

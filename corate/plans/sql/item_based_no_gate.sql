WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
),
req AS (SELECT DISTINCT user_id, business_id FROM test_ratings),
hist AS (
    SELECT r.user_id, r.business_id AS i, t.business_id AS j, t.rating AS r_uj
    FROM req r JOIN train t ON t.user_id = r.user_id AND t.business_id <> r.business_id
),
need AS (SELECT DISTINCT i, j FROM hist),
co AS (
    SELECT n.i, n.j, a.rating AS ri, b.rating AS rj,
           row_number() OVER (PARTITION BY n.i, n.j ORDER BY a.user_id) AS rn
    FROM need n
    JOIN train a ON a.business_id = n.i
    JOIN train b ON b.business_id = n.j AND b.user_id = a.user_id
),
sim AS (
    SELECT i, j, CASE WHEN sum(ri * rj) = 0 THEN 0.0
                      ELSE least(sum(ri * rj) / sqrt(sum(ri * ri) * sum(rj * rj)), 1.0) END AS s
    FROM co WHERE rn <= 4000 GROUP BY i, j
),
hs AS (
    SELECT h.user_id, h.i, h.j, h.r_uj, coalesce(sim.s, 0.0) AS s,
           count(*) OVER (PARTITION BY h.user_id, h.i) AS hsize
    FROM hist h LEFT JOIN sim USING (i, j)
),
kset AS (SELECT * FROM hs WHERE TRUE),
agg AS (SELECT user_id, i AS business_id, sum(s * r_uj) AS num, sum(abs(s)) AS den,
            min(CASE WHEN s <> 0 THEN sign(s) * r_uj END) AS lo, max(CASE WHEN s <> 0 THEN sign(s) * r_uj END) AS hi
     FROM kset GROUP BY user_id, i),
status AS (
    SELECT q.user_id, q.business_id, a.num, a.den, a.lo, a.hi,
           CASE WHEN q.user_id NOT IN (SELECT user_id FROM train) THEN 'cold_user'
                WHEN q.business_id NOT IN (SELECT business_id FROM train) THEN 'cold_item'
                WHEN coalesce(a.den, 0) = 0 THEN 'no_weight'
                ELSE 'ok' END AS status
    FROM req q LEFT JOIN agg a USING (user_id, business_id)
),
pred AS (
    SELECT user_id, business_id, CASE WHEN status = 'ok' THEN least(greatest(num / den, lo), hi) ELSE 0.0 END AS prediction, status
    FROM status
)
SELECT user_id, business_id, prediction, status FROM pred

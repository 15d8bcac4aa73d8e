WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
),
req AS (SELECT DISTINCT user_id, business_id FROM test_ratings),
us AS (SELECT user_id, count(*) AS n, sum(rating) AS s FROM train GROUP BY user_id),
sc AS (SELECT t.user_id, t.business_id, us.n, us.s, us.n * t.rating - us.s AS a FROM train t JOIN us USING (user_id)),
cand AS (
    SELECT r.user_id AS u, r.business_id AS i, c.user_id AS v, c.a / c.n AS dvi
    FROM req r JOIN sc c ON c.business_id = r.business_id
),
shared AS (
    SELECT c.u, c.i, c.v, x.a AS au, y.a AS av,
           row_number() OVER (PARTITION BY c.u, c.i, c.v ORDER BY x.business_id) AS rn
    FROM cand c
    JOIN sc x ON x.user_id = c.u AND x.business_id <> c.i
    JOIN sc y ON y.user_id = c.v AND y.business_id = x.business_id
),
sims AS (
    SELECT u, i, v, CASE WHEN sum(au * av) = 0 THEN 0.0 ELSE sum(au * av) / sqrt(sum(au * au) * sum(av * av)) END AS s
    FROM shared WHERE rn <= 14 GROUP BY u, i, v
),
allc AS (SELECT c.u, c.i, c.v, c.dvi, coalesce(sims.s, 0.0) AS s FROM cand c LEFT JOIN sims USING (u, i, v)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY u, i ORDER BY round(s, 12) DESC, v) AS k FROM allc),
ks AS (SELECT unnest([5, 10, 14, 20, 30]) AS kk),
agg AS (SELECT u AS user_id, i AS business_id, kk, sum(s * dvi) AS num, sum(abs(s)) AS den,
    min(CASE WHEN s <> 0 THEN sign(s) * dvi END) AS lo, max(CASE WHEN s <> 0 THEN sign(s) * dvi END) AS hi
    FROM ranked JOIN ks ON k <= kk GROUP BY ALL),
status AS (
    SELECT q.user_id, q.business_id, ks.kk, a.num, a.den, a.lo, a.hi, us.s / us.n AS m,
           CASE WHEN q.user_id NOT IN (SELECT user_id FROM train) THEN 'cold_user'
                WHEN q.business_id NOT IN (SELECT business_id FROM train) THEN 'cold_item'
                WHEN coalesce(a.den, 0) = 0 THEN 'no_weight'
                ELSE 'ok' END AS status
    FROM req q CROSS JOIN ks LEFT JOIN agg a ON a.user_id = q.user_id AND a.business_id = q.business_id AND a.kk = ks.kk
    LEFT JOIN us ON us.user_id = q.user_id
),
pred AS (SELECT user_id, business_id, kk, CASE WHEN status = 'ok' THEN m + least(greatest(num / den, lo), hi) ELSE 0.0 END AS prediction, status FROM status)
SELECT CAST(p.kk AS INTEGER) AS k, sqrt(avg((t.rating - p.prediction) * (t.rating - p.prediction))) AS rmse, count(*) AS n,
       CAST(sum(CASE WHEN p.status = 'ok' THEN 1 ELSE 0 END) AS BIGINT) AS ok
FROM test_ratings t JOIN pred p USING (user_id, business_id) GROUP BY p.kk

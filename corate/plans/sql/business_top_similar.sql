WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM train_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
    GROUP BY user_id, business_id
),
co AS (
    SELECT a.business_id AS b1, b.business_id AS b2, a.rating AS r1, b.rating AS r2,
           row_number() OVER (PARTITION BY a.business_id, b.business_id ORDER BY a.user_id) AS rn
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id
),
sim AS (
    SELECT b1, b2,
           CASE WHEN sum(r1 * r2) FILTER (WHERE rn <= 4000) = 0 THEN 0.0
                ELSE least(sum(r1 * r2) FILTER (WHERE rn <= 4000)
                           / sqrt(sum(r1 * r1) FILTER (WHERE rn <= 4000) * sum(r2 * r2) FILTER (WHERE rn <= 4000)), 1.0) END AS s,
           count(*) AS n_common,
           pow(sum(r1 * r2) FILTER (WHERE rn <= 4000), 2)
               / (sum(r1 * r1) FILTER (WHERE rn <= 4000) * sum(r2 * r2) FILTER (WHERE rn <= 4000)) AS squared
    FROM co GROUP BY b1, b2
),
both_ AS (
    SELECT b1 AS business_id, b2 AS other, s, n_common, squared FROM sim WHERE n_common >= 3
    UNION ALL SELECT b2, b1, s, n_common, squared FROM sim WHERE n_common >= 3
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY squared DESC, other) AS rank FROM both_)
SELECT business_id, CAST(rank AS INTEGER) AS rank, other AS similar_business_id, s AS similarity, n_common
FROM ranked WHERE rank <= 10

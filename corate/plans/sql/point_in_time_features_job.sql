WITH train AS (
    SELECT user_id, business_id, arg_max(rating, seq) AS rating
    FROM train_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, business_id
),
valid AS (
    SELECT * FROM rating_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND event_time IS NOT NULL
      AND ((op = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5) OR op = 'delete')
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS c FROM valid) WHERE c = 1
),
states AS (
    SELECT user_id, business_id, rating, NULL::TIMESTAMPTZ AS valid_from FROM train
    UNION ALL
    SELECT user_id, business_id, CASE WHEN arg_max(op, event_id) = 'upsert' THEN arg_max(rating, event_id) END, event_time
    FROM firsts GROUP BY user_id, business_id, event_time
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id, business_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM states
),
made AS (SELECT * FROM firsts WHERE op = 'upsert'),
held AS (SELECT * FROM periods WHERE rating IS NOT NULL),
of_business AS (
    SELECT event_id, count(h.rating) AS n, avg(h.rating) AS mean
    FROM made m LEFT JOIN held h ON h.business_id = m.business_id
        AND (h.valid_from IS NULL OR h.valid_from < m.event_time) AND (h.valid_to IS NULL OR h.valid_to >= m.event_time)
    GROUP BY event_id
),
of_user AS (
    SELECT event_id, count(h.rating) AS n, avg(h.rating) AS mean
    FROM made m LEFT JOIN held h ON h.user_id = m.user_id
        AND (h.valid_from IS NULL OR h.valid_from < m.event_time) AND (h.valid_to IS NULL OR h.valid_to >= m.event_time)
    GROUP BY event_id
)
SELECT m.event_id, user_id, business_id, rating, event_time, b.n AS business_n, b.mean AS business_mean, u.n AS user_n, u.mean AS user_mean
FROM made m JOIN of_business b ON b.event_id = m.event_id JOIN of_user u ON u.event_id = m.event_id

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
last AS (
    SELECT user_id, business_id, arg_max(op, (event_time, event_id)) AS op, arg_max(rating, (event_time, event_id)) AS rating
    FROM firsts GROUP BY user_id, business_id
),
cur AS (
    SELECT coalesce(l.user_id, t.user_id) AS user_id, coalesce(l.business_id, t.business_id) AS business_id,
           CASE WHEN l.op IS NULL THEN t.rating WHEN l.op = 'upsert' THEN l.rating END AS rating,
           (l.op IS NULL OR l.op = 'upsert') AS present
    FROM train t FULL JOIN last l ON l.user_id = t.user_id AND l.business_id = t.business_id
)
SELECT business_id, count(*) AS n, avg(rating) AS mean_rating FROM cur WHERE present GROUP BY business_id

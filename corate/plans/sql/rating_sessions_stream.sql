WITH valid AS (
    SELECT * FROM rating_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND event_time IS NOT NULL
      AND ((op = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5) OR op = 'delete')
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS c FROM valid) WHERE c = 1
),
marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= INTERVAL 7 DAYS AS goes_on
    FROM firsts WHERE arrival_time <= event_time + INTERVAL 72 HOURS
),
numbered AS (
    SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_changes,
       count(DISTINCT business_id) AS n_businesses
FROM numbered GROUP BY user_id, session

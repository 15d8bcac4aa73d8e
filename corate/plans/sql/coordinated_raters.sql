WITH valid AS (
    SELECT * FROM rating_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND event_time IS NOT NULL
      AND ((op = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5) OR op = 'delete')
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS c FROM valid) WHERE c = 1
),
made AS (SELECT DISTINCT user_id, business_id, epoch_us(event_time) AS t FROM firsts WHERE op = 'upsert')
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(DISTINCT a.business_id) AS n_businesses,
       min(abs(a.t - b.t)) // 1000000 AS closest_seconds
FROM made a JOIN made b ON a.business_id = b.business_id AND a.user_id < b.user_id AND abs(a.t - b.t) <= 3600000000
GROUP BY a.user_id, b.user_id

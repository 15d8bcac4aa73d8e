WITH valid AS (
    SELECT * FROM rating_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND event_time IS NOT NULL
      AND ((op = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5) OR op = 'delete')
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS c FROM valid) WHERE c = 1
)
SELECT business_id, CAST(to_timestamp(floor(epoch_us(event_time) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_events, avg(rating) AS mean_rating
FROM firsts WHERE op = 'upsert' AND arrival_time <= event_time + INTERVAL 72 HOURS
GROUP BY 1, 2

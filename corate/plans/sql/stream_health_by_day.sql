WITH tagged AS (
    SELECT *, (event_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND event_time IS NOT NULL
               AND ((op = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5) OR op = 'delete')) AS ok
    FROM rating_events
),
numbered AS (
    SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY event_id, ok ORDER BY arrival_time) END AS c FROM tagged
)
SELECT CAST(to_timestamp(floor(epoch_us(arrival_time) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS received,
       CAST(sum(CASE WHEN NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS invalid,
       CAST(sum(CASE WHEN ok AND c > 1 THEN 1 ELSE 0 END) AS BIGINT) AS redelivered,
       CAST(sum(CASE WHEN ok AND c = 1 AND arrival_time > event_time + INTERVAL 72 HOURS THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM numbered GROUP BY 1

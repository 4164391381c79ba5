-- Distinct (user, city, UTC day) of located, timed events, with last time and row count.
SELECT user_id, city_name, CAST(ts AS DATE) AS day, max(ts) AS last_ts, count(*) AS events
FROM enriched
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
GROUP BY user_id, city_name, CAST(ts AS DATE)

-- Distinct users and message senders per (month, week, zone).
SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month,
       CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week, zone_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN event_type = 'message' THEN user_id END) AS BIGINT) AS senders
FROM zoned WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL

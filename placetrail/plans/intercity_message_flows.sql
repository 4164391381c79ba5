-- Direct messages per month from the sender's city to the recipient's current city.
WITH cur AS (
  SELECT user_id, city_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM enriched WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
  ) WHERE k = 1
)
SELECT CAST(date_trunc('month', CAST(m.ts AS DATE)) AS DATE) AS month, m.city_name AS from_city,
       c.city_name AS to_city, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT m.message_from) AS BIGINT) AS senders
FROM enriched m LEFT JOIN cur c ON c.user_id = CAST(m.message_to AS VARCHAR)
WHERE m.event_type = 'message' AND m.ts IS NOT NULL AND m.city_name IS NOT NULL
  AND m.message_from IS NOT NULL AND m.message_to IS NOT NULL
GROUP BY ALL

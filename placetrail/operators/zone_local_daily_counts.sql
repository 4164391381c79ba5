-- Per city and local calendar day (each event in its own city's zone).
SELECT city_name, CAST(timezone(city_timezone, timezone('UTC', ts)) AS DATE) AS local_date,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
  CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM enriched WHERE ts IS NOT NULL AND city_name IS NOT NULL GROUP BY ALL

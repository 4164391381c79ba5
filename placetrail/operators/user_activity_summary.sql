-- Per-user activity profile over all of the user's rows.
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
  CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions,
  CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription')) AS BIGINT) AS other_events,
  CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days,
  CAST(count(DISTINCT city_name) AS BIGINT) AS cities,
  CAST(count(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS unlocated
FROM enriched WHERE user_id IS NOT NULL GROUP BY user_id

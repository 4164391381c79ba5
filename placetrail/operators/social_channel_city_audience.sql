-- Subscribers per channel and current city (NULL for users without one), with shares.
WITH subs AS (
  SELECT DISTINCT user_id, subscription_channel AS channel_id FROM flat_events
  WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
), cur AS (
  SELECT user_id, city_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM enriched WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
  ) WHERE k = 1
), cells AS (
  SELECT s.channel_id, c.city_name, CAST(count(*) AS BIGINT) AS subscribers
  FROM subs s LEFT JOIN cur c USING (user_id) GROUP BY ALL
)
SELECT *, subscribers / sum(subscribers) OVER (PARTITION BY channel_id) AS share FROM cells

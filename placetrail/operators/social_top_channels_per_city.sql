-- The 10 channels with most current subscribers per city (ties by channel id).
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
  SELECT c.city_name, s.channel_id, CAST(count(*) AS BIGINT) AS subscribers
  FROM subs s JOIN cur c USING (user_id) GROUP BY ALL
)
SELECT city_name, rank, channel_id, subscribers FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city_name ORDER BY subscribers DESC, channel_id) AS INTEGER) AS rank
  FROM cells) WHERE rank <= 10

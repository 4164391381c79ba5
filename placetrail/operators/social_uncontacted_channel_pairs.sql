-- Shared-channel pairs with no direct message between them in either direction.
WITH subs AS (
  SELECT DISTINCT user_id, subscription_channel AS channel_id FROM flat_events
  WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
), contacts AS (
  SELECT DISTINCT least(CAST(message_from AS VARCHAR), CAST(message_to AS VARCHAR)) AS a,
         greatest(CAST(message_from AS VARCHAR), CAST(message_to AS VARCHAR)) AS b
  FROM flat_events WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
)
SELECT x.user_id AS user_left, y.user_id AS user_right, CAST(count(*) AS BIGINT) AS shared_channels
FROM subs x JOIN subs y ON x.channel_id = y.channel_id AND x.user_id < y.user_id
WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.a = x.user_id AND c.b = y.user_id)
GROUP BY ALL

-- Pairs of different users subscribed to a common channel, with the number of such channels.
WITH subs AS (
  SELECT DISTINCT user_id, subscription_channel AS channel_id FROM flat_events
  WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
)
SELECT a.user_id AS user_left, b.user_id AS user_right, CAST(count(*) AS BIGINT) AS shared_channels
FROM subs a JOIN subs b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
GROUP BY ALL

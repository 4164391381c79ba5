-- Per channel: subscription rows, distinct subscribers, potential pairs.
SELECT subscription_channel AS channel_id, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers,
       CAST(count(DISTINCT user_id) * (count(DISTINCT user_id) - 1) / 2 AS BIGINT) AS pairs
FROM flat_events WHERE event_type = 'subscription' AND subscription_channel IS NOT NULL
GROUP BY subscription_channel

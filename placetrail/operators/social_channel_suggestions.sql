-- Channels that at least two of a user's contacts follow and the user does not, the best five.
WITH follows AS (
  SELECT DISTINCT user_id, subscription_channel AS channel_id FROM flat_events
  WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
), messages AS (
  SELECT CAST(message_from AS VARCHAR) AS a, CAST(message_to AS VARCHAR) AS b FROM flat_events
  WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL AND message_from <> message_to
), links AS (
  SELECT a AS user_id, b AS contact FROM messages UNION SELECT b, a FROM messages
), candidates AS (
  SELECT l.user_id, f.channel_id, count(*) AS contacts FROM links l JOIN follows f ON f.user_id = l.contact
  WHERE NOT EXISTS (SELECT 1 FROM follows o WHERE o.user_id = l.user_id AND o.channel_id = f.channel_id)
  GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
  SELECT c.*, n.followers,
         row_number() OVER (PARTITION BY c.user_id ORDER BY contacts DESC, followers DESC, c.channel_id) AS rank
  FROM candidates c JOIN (SELECT channel_id, count(*) AS followers FROM follows GROUP BY channel_id) n USING (channel_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, channel_id, CAST(contacts AS BIGINT) AS contacts,
       CAST(followers AS BIGINT) AS followers
FROM ranked WHERE rank <= 5

-- Friend suggestions with distance, shared channels and zone: pairs within 1 km
-- (latest located messages, brute force), sharing a channel, never in contact.
WITH latest AS (
  SELECT user_id, lat, lon, city_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM enriched WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL
  ) WHERE k = 1 AND lat IS NOT NULL
), near AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, a.city_name AS zone_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM latest a JOIN latest b ON a.user_id < b.user_id
), subs AS (
  SELECT DISTINCT user_id, subscription_channel AS channel_id FROM flat_events
  WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
), shared AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
  FROM subs a JOIN subs b ON a.channel_id = b.channel_id AND a.user_id < b.user_id GROUP BY ALL
), contacts AS (
  SELECT DISTINCT least(CAST(message_from AS VARCHAR), CAST(message_to AS VARCHAR)) AS user_left,
         greatest(CAST(message_from AS VARCHAR), CAST(message_to AS VARCHAR)) AS user_right
  FROM flat_events WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
)
SELECT n.user_left, n.user_right, n.zone_id, n.distance_km, CAST(s.shared_channels AS BIGINT) AS shared_channels
FROM near n JOIN shared s USING (user_left, user_right)
WHERE n.distance_km <= 1.0
  AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.user_left = n.user_left AND c.user_right = n.user_right)

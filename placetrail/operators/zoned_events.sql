-- Events at inherited positions with their zone: messages keep their own
-- position; every other row takes its user's latest timed message position
-- (NULL without a user or a timed message); zone is the nearest city there.
WITH latest AS (
  SELECT user_id, lat AS ilat, lon AS ilon, city_name AS izone FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM enriched WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL
  ) WHERE k = 1
)
SELECT e.user_id, e.event_type, e.ts,
  CASE WHEN e.event_type = 'message' THEN e.lat ELSE l.ilat END AS lat,
  CASE WHEN e.event_type = 'message' THEN e.lon ELSE l.ilon END AS lon,
  e.date, e.message_from, e.message_to, e.channel_id, e.subscription_channel, e.message_id,
  CASE WHEN e.event_type = 'message' THEN e.city_name ELSE l.izone END AS zone_id
FROM enriched e LEFT JOIN latest l ON e.user_id = l.user_id

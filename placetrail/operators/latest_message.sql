-- Each user's newest timed message: greatest ts, then message_id, lat, lon (NULL lowest).
SELECT user_id, ts, lat, lon, message_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                 lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
  FROM flat_events
  WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL
) WHERE k = 1

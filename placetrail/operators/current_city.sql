-- City and zone of each user's newest located message.
SELECT user_id, city_name AS act_city, city_timezone AS act_timezone, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                 lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
  FROM enriched
  WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
) WHERE k = 1

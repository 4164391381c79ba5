-- Per user and UTC day with a located message: the city of the day's last message, and the day's count.
SELECT user_id, day, city_name, messages FROM (
  SELECT user_id, CAST(ts AS DATE) AS day, city_name,
    row_number() OVER (PARTITION BY user_id, CAST(ts AS DATE)
                       ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS k,
    count(*) OVER (PARTITION BY user_id, CAST(ts AS DATE)) AS messages
  FROM enriched
  WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
) WHERE k = 1

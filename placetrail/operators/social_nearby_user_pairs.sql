-- Pairs of users whose latest located messages are within 1 km, by brute force over all pairs.
WITH pos AS (
  SELECT user_id, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM flat_events WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL
  ) WHERE k = 1 AND lat IS NOT NULL
), d AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM pos a JOIN pos b ON a.user_id < b.user_id
)
SELECT * FROM d WHERE distance_km <= 1.0

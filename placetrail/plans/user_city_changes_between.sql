-- Users whose current city at 2026-05-01 differs from the one at 2026-03-01 (messages before each cut-off).
WITH msgs AS (
  SELECT * FROM enriched
  WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
), at1 AS (
  SELECT user_id, city_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM msgs WHERE ts < TIMESTAMP '2026-03-01 00:00:00') WHERE k = 1
), at2 AS (
  SELECT user_id, city_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM msgs WHERE ts < TIMESTAMP '2026-05-01 00:00:00') WHERE k = 1
)
SELECT b.user_id, a.city_name AS old_city, b.city_name AS new_city
FROM at2 b LEFT JOIN at1 a USING (user_id)
WHERE a.city_name IS DISTINCT FROM b.city_name

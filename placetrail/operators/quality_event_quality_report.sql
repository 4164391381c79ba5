-- Rows affected by each issue per load date, each extra copy of a row counted as a repeat.
WITH rowsx AS (
  SELECT f.*, r.lat AS raw_lat, r.lon AS raw_lon,
    count(*) OVER (PARTITION BY r.event_type, r.lat, r.lon, r.date, r.event) AS copies,
    row_number() OVER (PARTITION BY r.event_type, r.lat, r.lon, r.date, r.event) AS copy_no
  FROM (SELECT row_number() OVER () AS rid, * FROM geo_events) r
  JOIN (SELECT row_number() OVER () AS rid, * FROM flat_events) f ON r.rid = f.rid
), flags AS (
  SELECT date,
    user_id IS NULL AS no_actor, ts IS NULL AS bad_time, lat IS NULL AS unlocated,
    (raw_lat IS NOT NULL AND raw_lon IS NOT NULL AND lat IS NULL) AS bad_position,
    (event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription')) AS unknown_type,
    (ts IS NOT NULL AND CAST(ts AS DATE) < date) AS late,
    copy_no > 1 AS repeat
  FROM rowsx
), unpivoted AS (
  UNPIVOT flags ON no_actor, bad_time, unlocated, bad_position, unknown_type, late, repeat
  INTO NAME issue VALUE hit
), totals AS (SELECT date, count(*) AS total FROM geo_events GROUP BY date)
SELECT u.date, u.issue, CAST(count(*) AS BIGINT) AS rows, count(*) / any_value(t.total) AS share
FROM unpivoted u JOIN totals t ON u.date = t.date
WHERE u.hit GROUP BY u.date, u.issue

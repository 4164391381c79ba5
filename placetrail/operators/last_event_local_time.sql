-- Local wall-clock time of each user's last located event (order: ts, city name), in its own zone.
SELECT user_id, city_name, ts,
       CAST(timezone(city_timezone, timezone('UTC', ts)) AS TIMESTAMP) AS local_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, city_name DESC, city_timezone DESC) AS k
  FROM enriched WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
) WHERE k = 1

-- Every event with its nearest city, by brute force: each located event against
-- every city, smallest (haversine distance, name, zone) first.
WITH numbered AS (
  SELECT row_number() OVER () AS rid, * FROM flat_events
), dist AS (
  SELECT n.rid, c.city_name, c.city_timezone,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(c.city_lat) - radians(n.lat)) / 2), 2)
      + cos(radians(n.lat)) * cos(radians(c.city_lat))
        * pow(sin((radians(c.city_lon) - radians(n.lon)) / 2), 2)))) AS distance_km
  FROM numbered n CROSS JOIN cities c
  WHERE n.lat IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, city_name, city_timezone) AS k
  FROM dist
)
SELECT n.user_id, n.event_type, n.ts, n.lat, n.lon, n.date, n.message_from, n.message_to,
       n.channel_id, n.subscription_channel, n.message_id,
       r.city_name, r.city_timezone, r.distance_km
FROM numbered n LEFT JOIN ranked r ON r.rid = n.rid AND r.k = 1

-- Haversine distances between all ordered pairs of different city rows (rows numbered by name, lat, lon).
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY city_name, city_lat, city_lon, city_timezone, city_id) AS r FROM cities
)
SELECT CAST(a.r AS INTEGER) AS from_row, CAST(b.r AS INTEGER) AS to_row, a.city_name AS from_city,
  b.city_name AS to_city,
  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.city_lat) - radians(a.city_lat)) / 2), 2)
    + cos(radians(a.city_lat)) * cos(radians(b.city_lat))
      * pow(sin((radians(b.city_lon) - radians(a.city_lon)) / 2), 2)))) AS distance_km
FROM n a JOIN n b ON a.r <> b.r

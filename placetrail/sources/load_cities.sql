-- Typed city list.
SELECT city_id, city_name, city_lat, city_lon, city_timezone FROM cities

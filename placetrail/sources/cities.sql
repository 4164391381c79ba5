-- Typed city list: trimmed names and zones, centres read with a decimal point or comma.
SELECT
  TRY_CAST(trim(id) AS INTEGER) AS city_id,
  trim(city) AS city_name,
  TRY_CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS city_lat,
  TRY_CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS city_lon,
  trim(timezone) AS city_timezone
FROM geo_cities

-- Events at which a user entered a different city (order: ts, city name), numbered from 1.
WITH ordered AS (
  SELECT user_id, ts, city_name,
         lag(city_name) OVER (PARTITION BY user_id ORDER BY ts, city_name) AS prev
  FROM enriched
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, city_name) AS BIGINT) AS seq,
       ts, city_name, prev AS prev_city
FROM ordered WHERE prev IS NULL OR prev <> city_name

-- Each user's route: cities entered in time order, and the number of entries.
WITH ordered AS (
  SELECT user_id, ts, city_name,
         lag(city_name) OVER (PARTITION BY user_id ORDER BY ts, city_name) AS prev
  FROM enriched
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
)
SELECT user_id, CAST(count(*) AS BIGINT) AS travel_count, list(city_name ORDER BY ts, city_name) AS travel_array
FROM ordered WHERE prev IS NULL OR prev <> city_name GROUP BY user_id

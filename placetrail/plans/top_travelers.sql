-- The 100 users with the longest routes (ties by id as text).
WITH ordered AS (
  SELECT user_id, ts, city_name, lag(city_name) OVER (PARTITION BY user_id ORDER BY ts, city_name) AS prev
  FROM enriched WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
), routes AS (
  SELECT user_id, count(*) AS travel_count, count(DISTINCT city_name) AS distinct_cities
  FROM ordered WHERE prev IS NULL OR prev <> city_name GROUP BY user_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY travel_count DESC, user_id) AS INTEGER) AS rank, user_id,
         CAST(travel_count AS BIGINT) AS travel_count, CAST(distinct_cities AS BIGINT) AS distinct_cities
  FROM routes) WHERE rank <= 100

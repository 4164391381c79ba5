-- The user mart: current city (newest located message), home (most recent stay of
-- at least 27 days, else the current city), route over located events, local time
-- of the last located event in its own zone.
WITH located AS (
  SELECT * FROM enriched WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
), cur AS (
  SELECT user_id, city_name AS act_city FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST,
                                   lat DESC NULLS LAST, lon DESC NULLS LAST) AS k
    FROM located WHERE event_type = 'message') WHERE k = 1
), presence AS (
  SELECT user_id, city_name, CAST(ts AS DATE) AS day, max(ts) AS last_ts FROM located GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(city_name) OVER w IS NULL OR lag(city_name) OVER w <> city_name THEN 1 ELSE 0 END AS opens
  FROM presence WINDOW w AS (PARTITION BY user_id ORDER BY day, last_ts, city_name)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY day
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_no
  FROM flagged
), stays AS (
  SELECT user_id, city_name, stay_no, max(day) AS end_date,
         date_diff('day', min(day), max(day)) + 1 AS days
  FROM numbered GROUP BY ALL
), home AS (
  SELECT user_id, city_name AS home_city FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_date DESC, city_name) AS k
    FROM stays WHERE days >= 27) WHERE k = 1
), trans AS (
  SELECT user_id, ts, city_name, lag(city_name) OVER (PARTITION BY user_id ORDER BY ts, city_name) AS prev
  FROM located
), routes AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS travel_count, list(city_name ORDER BY ts, city_name) AS travel_array
  FROM trans WHERE prev IS NULL OR prev <> city_name GROUP BY user_id
), clock AS (
  SELECT user_id, CAST(timezone(city_timezone, timezone('UTC', ts)) AS TIMESTAMP) AS local_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, city_name DESC, city_timezone DESC) AS k
    FROM located) WHERE k = 1
)
SELECT c.user_id, c.act_city, coalesce(h.home_city, c.act_city) AS home_city, r.travel_count, r.travel_array,
       k.local_time
FROM cur c LEFT JOIN home h USING (user_id) LEFT JOIN routes r USING (user_id) LEFT JOIN clock k USING (user_id)

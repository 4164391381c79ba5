-- Stays: a day row opens a stay when its city differs from the previous row's
-- (order: day, last time, city); the stay number counts openings up to the row's day.
WITH presence AS (
  SELECT user_id, city_name, CAST(ts AS DATE) AS day, max(ts) AS last_ts
  FROM enriched
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
  GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(city_name) OVER (PARTITION BY user_id ORDER BY day, last_ts, city_name) IS NULL
                   OR lag(city_name) OVER (PARTITION BY user_id ORDER BY day, last_ts, city_name) <> city_name
                 THEN 1 ELSE 0 END AS opens
  FROM presence
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY day
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_no
  FROM flagged
)
SELECT user_id, city_name, CAST(stay_no AS BIGINT) AS stay_no, min(day) AS start_date, max(day) AS end_date,
       CAST(date_diff('day', min(day), max(day)) + 1 AS INTEGER) AS days
FROM numbered GROUP BY user_id, city_name, stay_no

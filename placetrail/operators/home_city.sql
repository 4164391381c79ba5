-- City of the most recent stay of at least 27 days (ties: smaller name).
WITH presence AS (
  SELECT user_id, city_name, CAST(ts AS DATE) AS day, max(ts) AS last_ts
  FROM enriched
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL
  GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(city_name) OVER w IS NULL OR lag(city_name) OVER w <> city_name THEN 1 ELSE 0 END AS opens
  FROM presence WINDOW w AS (PARTITION BY user_id ORDER BY day, last_ts, city_name)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY day
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_no
  FROM flagged
), stays AS (
  SELECT user_id, city_name, stay_no, min(day) AS start_date, max(day) AS end_date,
         CAST(date_diff('day', min(day), max(day)) + 1 AS INTEGER) AS days
  FROM numbered GROUP BY ALL
)
SELECT user_id, city_name AS home_city, start_date, end_date, days FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_date DESC, city_name) AS k
  FROM stays WHERE days >= 27
) WHERE k = 1

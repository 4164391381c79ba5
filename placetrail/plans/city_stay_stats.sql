-- Per city: stays, users with a stay, mean and longest stay, stays of at least 27 days.
WITH presence AS (
  SELECT user_id, city_name, CAST(ts AS DATE) AS day, max(ts) AS last_ts
  FROM enriched WHERE user_id IS NOT NULL AND ts IS NOT NULL AND city_name IS NOT NULL GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(city_name) OVER w IS NULL OR lag(city_name) OVER w <> city_name THEN 1 ELSE 0 END AS opens
  FROM presence WINDOW w AS (PARTITION BY user_id ORDER BY day, last_ts, city_name)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY day
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_no
  FROM flagged
), stays AS (
  SELECT user_id, city_name, stay_no, date_diff('day', min(day), max(day)) + 1 AS days
  FROM numbered GROUP BY ALL
)
SELECT city_name, CAST(count(*) AS BIGINT) AS stays, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  avg(days) AS avg_days, CAST(max(days) AS INTEGER) AS max_days,
  CAST(count(*) FILTER (WHERE days >= 27) AS BIGINT) AS long_stays
FROM stays GROUP BY city_name

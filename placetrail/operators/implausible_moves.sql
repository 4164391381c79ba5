-- Steps between a user's distinct (time, position) rows that are long and faster than any traveller.
WITH places AS (
  SELECT DISTINCT user_id, ts, lat, lon FROM flat_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), steps AS (
  SELECT *, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM places WINDOW w AS (PARTITION BY user_id ORDER BY ts, lat, lon)
), moves AS (
  SELECT user_id, ts, date_diff('microsecond', ts0, ts) / 3.6e9 AS hours,
    2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS km
  FROM steps WHERE ts0 IS NOT NULL
), judged AS (SELECT *, km >= 100 AND km > 1000 * hours AS bad FROM moves)
SELECT user_id, CAST(count(*) AS BIGINT) AS moves, CAST(count(*) FILTER (bad) AS BIGINT) AS implausible,
       max(km) FILTER (bad) AS longest_km, min(ts) FILTER (bad) AS first_ts
FROM judged GROUP BY user_id HAVING count(*) FILTER (bad) > 0

-- Each event's wall-clock time and date in its nearest city's zone.
SELECT user_id, event_type, ts, city_name, city_timezone,
  CAST(timezone(city_timezone, timezone('UTC', ts)) AS TIMESTAMP) AS local_ts,
  CAST(CAST(timezone(city_timezone, timezone('UTC', ts)) AS TIMESTAMP) AS DATE) AS local_date
FROM enriched

-- Events per city, local ISO weekday (1 = Monday) and local hour, with each cell's share of the city.
WITH t AS (
  SELECT city_name, event_type, CAST(timezone(city_timezone, timezone('UTC', ts)) AS TIMESTAMP) AS local_ts
  FROM enriched
), cells AS (
  SELECT city_name, CAST(isodow(local_ts) AS INTEGER) AS weekday, CAST(hour(local_ts) AS INTEGER) AS hour,
         CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages
  FROM t WHERE local_ts IS NOT NULL GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY city_name) AS share FROM cells

-- Per source and load date: timed rows, rows dated after their event day, the largest lag, early rows.
WITH t AS (
  SELECT 'main' AS source, date, ts FROM flat_events
  UNION ALL SELECT 'late', date, ts FROM flat_late_events
)
SELECT source, date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE date_diff('day', CAST(ts AS DATE), date) > 0) AS BIGINT) AS late_rows,
  CAST(greatest(max(date_diff('day', CAST(ts AS DATE), date)), 0) AS INTEGER) AS max_lag_days,
  CAST(count(*) FILTER (WHERE date_diff('day', CAST(ts AS DATE), date) < 0) AS BIGINT) AS early_rows
FROM t WHERE ts IS NOT NULL GROUP BY source, date

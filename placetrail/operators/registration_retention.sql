-- Active users of each registration month and zone by months since registration.
WITH first_times AS (
  SELECT user_id, min(ts) AS reg_ts FROM zoned WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
), cohorts AS (
  SELECT f.user_id, CAST(date_trunc('month', f.reg_ts) AS DATE) AS reg_month, min(z.zone_id) AS zone_id
  FROM first_times f JOIN zoned z ON z.user_id = f.user_id AND z.ts = f.reg_ts GROUP BY f.user_id, f.reg_ts
), sizes AS (
  SELECT reg_month, zone_id, count(*) AS registered FROM cohorts GROUP BY ALL
), active AS (
  SELECT c.reg_month, c.zone_id, date_diff('month', c.reg_month, e.ts) AS months_after, count(DISTINCT e.user_id) AS active
  FROM cohorts c JOIN flat_events e ON e.user_id = c.user_id WHERE e.ts IS NOT NULL GROUP BY ALL
)
SELECT a.reg_month, a.zone_id, CAST(months_after AS INTEGER) AS months_after, CAST(registered AS BIGINT) AS registered,
       CAST(active AS BIGINT) AS active, active / registered AS share
FROM active a JOIN sizes s ON a.reg_month = s.reg_month AND a.zone_id IS NOT DISTINCT FROM s.zone_id

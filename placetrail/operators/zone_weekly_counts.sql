-- Weekly counts per (month, week, zone) of timed rows at inherited positions, with registrations.
WITH cal AS (
  SELECT *, date_trunc('month', CAST(ts AS DATE)) AS month, date_trunc('week', CAST(ts AS DATE)) AS week
  FROM zoned WHERE ts IS NOT NULL
), regs AS (
  SELECT z.user_id, f.reg_ts, min(z.zone_id) AS zone_id
  FROM zoned z JOIN (SELECT user_id, min(ts) AS reg_ts FROM zoned
                     WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id) f
    ON z.user_id = f.user_id AND z.ts = f.reg_ts
  GROUP BY z.user_id, f.reg_ts
), reg_counts AS (
  SELECT date_trunc('month', CAST(reg_ts AS DATE)) AS month, date_trunc('week', CAST(reg_ts AS DATE)) AS week,
         zone_id, count(*) AS registrations
  FROM regs GROUP BY ALL
), counts AS (
  SELECT month, week, zone_id,
    count(*) FILTER (WHERE event_type = 'message') AS messages,
    count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
    count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions
  FROM cal GROUP BY ALL
)
SELECT CAST(c.month AS DATE) AS month, CAST(c.week AS DATE) AS week, c.zone_id,
  CAST(c.messages AS BIGINT) AS messages, CAST(c.reactions AS BIGINT) AS reactions,
  CAST(c.subscriptions AS BIGINT) AS subscriptions, CAST(coalesce(r.registrations, 0) AS BIGINT) AS registrations
FROM counts c LEFT JOIN reg_counts r
  ON c.month = r.month AND c.week = r.week AND c.zone_id IS NOT DISTINCT FROM r.zone_id

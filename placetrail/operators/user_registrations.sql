-- First timed event per user; at the earliest time the smallest non-NULL zone and type.
SELECT user_id, reg_ts, CAST(reg_ts AS DATE) AS reg_date, reg_type, zone_id FROM (
  SELECT z.user_id, f.reg_ts, min(z.event_type) AS reg_type, min(z.zone_id) AS zone_id
  FROM zoned z JOIN (SELECT user_id, min(ts) AS reg_ts FROM zoned
                     WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id) f
    ON z.user_id = f.user_id AND z.ts = f.reg_ts
  GROUP BY z.user_id, f.reg_ts
)

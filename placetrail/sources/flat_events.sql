-- Flat typed events of one raw feed table, as flatten_events defines them,
-- plus the raw time text as raw_datetime.
-- {events} is the raw table.  Time text: trimmed, then date, ' ' or 'T',
-- time with an optional 1-6 digit fraction, optional 'Z' or +HH:MM/-HH:MM.
WITH parsed AS (
  SELECT *,
    trim(event.datetime) AS t,
    '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$' AS p
  FROM {events}
), parts AS (
  SELECT *,
    regexp_full_match(coalesce(t, ''), p) AS ok,
    regexp_extract(t, p, 1) AS d, regexp_extract(t, p, 2) AS tm, regexp_extract(t, p, 4) AS z
  FROM parsed
), offs AS (
  SELECT *,
    CASE WHEN z = '' OR z = 'Z' THEN 0
         WHEN CAST(substr(z, 2, 2) AS INTEGER) <= 18 AND CAST(substr(z, 5, 2) AS INTEGER) <= 59
         THEN (CASE WHEN substr(z, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(z, 2, 2) AS INTEGER) * 60 + CAST(substr(z, 5, 2) AS INTEGER))
    END AS off_min,
    lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS located
  FROM parts
)
SELECT
  coalesce(CAST(event."user" AS VARCHAR), CAST(event.reaction_from AS VARCHAR),
           CAST(event.subscription_user AS VARCHAR), CAST(event.message_from AS VARCHAR)) AS user_id,
  event_type,
  CASE WHEN ok AND off_min IS NOT NULL
       THEN TRY_CAST(d || ' ' || tm AS TIMESTAMP) - to_minutes(CAST(off_min AS BIGINT)) END AS ts,
  CASE WHEN located THEN lat END AS lat,
  CASE WHEN located THEN lon END AS lon,
  date,
  event.message_from AS message_from,
  event.message_to AS message_to,
  event.channel_id AS channel_id,
  event.subscription_channel AS subscription_channel,
  event.message_id AS message_id,
  event.datetime AS raw_datetime
FROM offs

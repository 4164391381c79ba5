-- Distinct recipients, senders and contacts per user id text.
WITH m AS (
  SELECT DISTINCT CAST(message_from AS VARCHAR) AS s, CAST(message_to AS VARCHAR) AS r FROM flat_events
  WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL AND message_from <> message_to
), p AS (SELECT DISTINCT least(s, r) AS a, greatest(s, r) AS b FROM m),
ids AS (SELECT s AS u FROM m UNION SELECT r FROM m)
SELECT u AS user_id,
  CAST((SELECT count(*) FROM m WHERE m.s = ids.u) AS BIGINT) AS sent_to,
  CAST((SELECT count(*) FROM m WHERE m.r = ids.u) AS BIGINT) AS received_from,
  CAST((SELECT count(*) FROM p WHERE p.a = ids.u OR p.b = ids.u) AS BIGINT) AS contacts
FROM ids

-- Unordered pairs (as text, smaller first) that exchanged a direct message.
SELECT least(a, b) AS user_left, greatest(a, b) AS user_right, CAST(count(*) AS BIGINT) AS messages,
       min(ts) AS first_ts
FROM (SELECT CAST(message_from AS VARCHAR) AS a, CAST(message_to AS VARCHAR) AS b, ts FROM flat_events
      WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
        AND message_from <> message_to)
GROUP BY ALL

-- Flat events with non-message rows moved to their user's latest message position.
SELECT user_id, event_type, ts, lat, lon, date, message_from, message_to, channel_id,
       subscription_channel, message_id
FROM zoned

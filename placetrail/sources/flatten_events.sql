-- Flat typed events, one per raw row.
SELECT user_id, event_type, ts, lat, lon, date, message_from, message_to, channel_id,
       subscription_channel, message_id
FROM flat_events

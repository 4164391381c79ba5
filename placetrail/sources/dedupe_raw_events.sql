-- One row per distinct raw row.
SELECT DISTINCT event_type, lat, lon, date, event."user" AS ev_user, event.reaction_from AS ev_reaction_from,
  event.subscription_user AS ev_subscription_user, event.message_from AS ev_message_from,
  event.message_to AS ev_message_to, event.datetime AS ev_datetime, event.channel_id AS ev_channel_id,
  event.subscription_channel AS ev_subscription_channel, event.message_id AS ev_message_id,
  event.message AS ev_message, event.reaction_type AS ev_reaction_type
FROM geo_events

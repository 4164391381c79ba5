-- The zone mart: weekly counts with the month's totals repeated on each week row.
SELECT month, zone_id, week,
  messages AS week_message, reactions AS week_reaction, subscriptions AS week_subscription,
  registrations AS week_user,
  CAST(sum(messages) OVER m AS BIGINT) AS month_message, CAST(sum(reactions) OVER m AS BIGINT) AS month_reaction,
  CAST(sum(subscriptions) OVER m AS BIGINT) AS month_subscription,
  CAST(sum(registrations) OVER m AS BIGINT) AS month_user
FROM weekly WINDOW m AS (PARTITION BY month, zone_id)

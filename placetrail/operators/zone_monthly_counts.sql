-- Monthly counts per zone: the weekly rows summed.
SELECT month, zone_id, CAST(sum(messages) AS BIGINT) AS messages, CAST(sum(reactions) AS BIGINT) AS reactions,
       CAST(sum(subscriptions) AS BIGINT) AS subscriptions, CAST(sum(registrations) AS BIGINT) AS registrations
FROM weekly GROUP BY month, zone_id

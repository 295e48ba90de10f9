-- uses: feed_orders
SELECT if(sender IS NULL, if(receiver IS NULL, 'all', 'destination'), if(receiver IS NULL, 'origin', 'route'))
           AS route_level,
       coalesce(sender, '*') AS seller_state, coalesce(receiver, '*') AS customer_state,
       count(*) AS delivered_orders, count(*) FILTER (is_late) AS late_deliveries,
       avg(calendar_days) AS avg_delivery_days
FROM (SELECT coalesce(seller_state, 'unknown') AS sender, coalesce(customer_state, 'unknown') AS receiver,
             is_late, calendar_days
      FROM feed_orders WHERE delivery IS NOT NULL)
GROUP BY CUBE (sender, receiver)

-- uses: feed_orders
SELECT event_date, coalesce(orders_created, 0) AS orders_created, coalesce(orders_delivered, 0) AS orders_delivered,
       coalesce(late_deliveries, 0) AS late_deliveries
FROM (SELECT purchase::DATE AS event_date, count(*) AS orders_created FROM feed_orders GROUP BY ALL)
FULL JOIN (SELECT delivery::DATE AS event_date, count(*) AS orders_delivered,
                  count(*) FILTER (is_late) AS late_deliveries
           FROM feed_orders GROUP BY ALL) USING (event_date)
WHERE event_date IS NOT NULL

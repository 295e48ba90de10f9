-- uses: feed_orders
SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (is_late) AS late_deliveries,
       avg(calendar_days) AS avg_delivery_days
FROM feed_orders
WHERE delivery IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL

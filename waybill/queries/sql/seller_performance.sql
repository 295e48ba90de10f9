-- uses: order_facts
SELECT coalesce(seller_id, '') AS seller_id, count(carrier) AS shipped_orders, count(delivery) AS delivered_orders,
       count(*) FILTER (is_late) AS late_deliveries, avg(calendar_days) AS avg_delivery_days
FROM order_facts
GROUP BY 1
HAVING shipped_orders + delivered_orders > 0

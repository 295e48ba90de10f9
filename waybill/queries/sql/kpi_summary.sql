-- uses: order_facts
SELECT count(*) AS total_orders,
       count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
       count(*) FILTER (status = 'SHIPPED') AS shipped_orders,
       count(*) FILTER (status = 'APPROVED') AS approved_orders,
       count(*) FILTER (status = 'CREATED') AS created_orders,
       avg(elapsed_days) AS avg_delivery_days,
       count(*) FILTER (is_late) AS late_deliveries
FROM order_facts

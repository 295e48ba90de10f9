-- uses: replayed_orders
SELECT count(*) AS total_orders,
       count(*) FILTER (last_type = 'DELIVERED_TO_CUSTOMER') AS delivered_orders,
       count(*) FILTER (last_type = 'SHIPPED_TO_CARRIER') AS shipped_orders,
       count(*) FILTER (last_type = 'PAYMENT_APPROVED') AS approved_orders,
       count(*) FILTER (last_type = 'ORDER_CREATED') AS created_orders,
       avg(epoch(delivery) - epoch(purchase)) / 86400 AS avg_delivery_days,
       count(*) FILTER (delivery > estimate) AS late_deliveries
FROM replayed_orders

-- uses: replayed_orders
SELECT coalesce(seller_id, '') AS seller_id, count(*) AS delivered_orders,
       count(*) FILTER (delivery > estimate) AS late_deliveries,
       avg(delivery::DATE - purchase::DATE) AS avg_delivery_days
FROM replayed_orders
WHERE delivery IS NOT NULL
GROUP BY 1

-- uses: distinct_orders
SELECT date_trunc('month', delivery)::DATE AS delivery_month, is_late::INT AS is_late,
       count(*) AS delivered_orders, count(next_purchase) AS followed_orders,
       avg(epoch(next_purchase) - epoch(delivery)) / 86400 AS mean_days_to_next
FROM (
    SELECT *, (SELECT min(n.purchase) FROM distinct_orders n
               WHERE n.person = o.person AND n.order_id <> o.order_id
                 AND n.purchase > o.delivery AND n.purchase <= o.delivery + INTERVAL 90 DAYS) AS next_purchase
    FROM distinct_orders o
    WHERE person IS NOT NULL AND delivery IS NOT NULL
)
GROUP BY 1, 2

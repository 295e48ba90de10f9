-- uses: order_facts
SELECT *, row_number() OVER (ORDER BY late_deliveries DESC, delivered_orders DESC, seller_id)::INT AS seller_rank
FROM (
    SELECT coalesce(seller_id, '') AS seller_id, count(*) AS delivered_orders,
           count(*) FILTER (is_late) AS late_deliveries, avg(calendar_days) AS mean_days,
           sum(calendar_days) AS total_days, count(calendar_days) AS timed_orders
    FROM order_facts
    WHERE delivery IS NOT NULL
    GROUP BY 1
)

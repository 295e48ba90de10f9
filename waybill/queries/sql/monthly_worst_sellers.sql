-- uses: order_facts
WITH ranks AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_month
                                 ORDER BY late_deliveries DESC, delivered_orders DESC, seller_id) AS seller_rank
    FROM (SELECT date_trunc('month', delivery)::DATE AS delivery_month, seller_id,
                 count(*) AS delivered_orders, count(*) FILTER (is_late) AS late_deliveries
          FROM order_facts WHERE seller_id IS NOT NULL AND delivery IS NOT NULL GROUP BY ALL)
)
SELECT r.delivery_month, r.seller_id, r.seller_rank, r.delivered_orders, r.late_deliveries,
       p.seller_rank AS previous_rank
FROM ranks r
LEFT JOIN ranks p ON p.seller_id = r.seller_id AND p.delivery_month + INTERVAL 1 MONTH = r.delivery_month
WHERE r.seller_rank <= 20

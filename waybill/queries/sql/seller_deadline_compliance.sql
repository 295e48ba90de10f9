-- uses: order_facts
SELECT seller_id, count(*) AS shipped_orders, count(*) FILTER (carrier > deadline) AS missed_deadlines,
       avg(epoch(carrier) - epoch(deadline)) FILTER (carrier > deadline) / 3600 AS mean_hours_over,
       count(*) FILTER (is_late AND carrier > deadline) AS late_by_seller,
       count(*) FILTER (is_late AND carrier <= deadline) AS late_by_carrier
FROM order_facts
WHERE seller_id IS NOT NULL AND deadline IS NOT NULL AND carrier IS NOT NULL
GROUP BY ALL

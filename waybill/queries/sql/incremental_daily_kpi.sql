-- uses: merged_orders
WITH versions AS (
    SELECT true AS is_old, * FROM stored_orders UNION ALL BY NAME SELECT false AS is_old, * FROM merged_orders
), counted AS (
    SELECT is_old, order_purchase_timestamp::DATE AS event_date, 'created' AS kind FROM versions
    UNION ALL SELECT is_old, order_delivered_customer_date::DATE, 'delivered' FROM versions
    UNION ALL SELECT is_old, order_delivered_customer_date::DATE, 'late' FROM versions
              WHERE order_delivered_customer_date > order_estimated_delivery_date
), both_counts AS (
    SELECT event_date,
           count(*) FILTER (is_old AND kind = 'created') AS old_created,
           count(*) FILTER (is_old AND kind = 'delivered') AS old_delivered,
           count(*) FILTER (is_old AND kind = 'late') AS old_late,
           count(*) FILTER (NOT is_old AND kind = 'created') AS orders_created,
           count(*) FILTER (NOT is_old AND kind = 'delivered') AS orders_delivered,
           count(*) FILTER (NOT is_old AND kind = 'late') AS late_deliveries
    FROM counted
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT event_date,
       CASE 0 WHEN old_created + old_delivered THEN 'insert'
              WHEN orders_created + orders_delivered THEN 'delete'
              ELSE 'update' END AS change_kind,
       * EXCLUDE (event_date)
FROM both_counts
WHERE [old_created, old_delivered, old_late] <> [orders_created, orders_delivered, late_deliveries]

-- uses: daily_totals, seller_totals, order_facts
SELECT 'daily' AS report, event_date::VARCHAR AS row_key, orders_created, orders_delivered AS delivered_orders,
       late_deliveries, NULL::DOUBLE AS delivery_days
FROM daily_totals
UNION ALL SELECT 'seller', seller_id, NULL, delivered_orders, late_deliveries, mean_days FROM seller_totals
UNION ALL SELECT 'order', order_id, NULL, 1, is_late::INT, calendar_days FROM order_facts WHERE delivery IS NOT NULL

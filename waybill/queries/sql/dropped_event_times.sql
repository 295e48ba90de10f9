-- uses: valid_times
SELECT *
FROM (
    SELECT order_id AS original_order_id, 'ORDER_CREATED' AS event_type, order_purchase_timestamp AS raw_time
    FROM raw_orders
    UNION ALL SELECT order_id, 'ORDER_TERMINATED', order_purchase_timestamp FROM raw_orders
              WHERE order_status IN ('canceled', 'unavailable')
    UNION ALL SELECT order_id, 'PAYMENT_APPROVED', order_approved_at FROM raw_orders
    UNION ALL SELECT order_id, 'SHIPPED_TO_CARRIER', order_delivered_carrier_date FROM raw_orders
    UNION ALL SELECT order_id, 'DELIVERED_TO_CUSTOMER', order_delivered_customer_date FROM raw_orders
    UNION ALL SELECT order_id, 'SELLER_SHIPPING_DEADLINE_SET', shipping_limit_date FROM raw_items
    UNION ALL SELECT order_id, 'REVIEW_CREATED', review_creation_date FROM raw_reviews
    UNION ALL SELECT order_id, 'REVIEW_ANSWERED', review_answer_timestamp FROM raw_reviews
)
ANTI JOIN valid_times ON text = raw_time
WHERE raw_time IS NOT NULL

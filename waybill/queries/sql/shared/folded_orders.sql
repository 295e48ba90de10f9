-- uses: complete_events, checked_messages
-- Order state under each way of choosing and ordering events.
WITH steps AS (
    SELECT 'feed by arrival' AS replay, seq AS step, * FROM complete_events
    UNION ALL BY NAME
    SELECT 'feed by time' AS replay, row_number() OVER (ORDER BY event_time, event_type, seq) AS step, *
    FROM complete_events
    UNION ALL BY NAME
    SELECT 'queue' AS replay, seq AS step, * FROM checked_messages WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT 'queue within 30 days' AS replay, seq AS step, *
    FROM checked_messages
    WHERE reject_reason IS NULL AND event_time >= consumed_at - INTERVAL 30 DAYS
)
SELECT replay, order_id,
       any_value(customer_id ORDER BY step) AS customer_id,
       any_value(seller_id ORDER BY step) AS seller_id,
       any_value(product_id ORDER BY step) AS product_id,
       last(status ORDER BY step) AS status,
       first(CASE WHEN event_type = 'ORDER_CREATED' THEN event_time END ORDER BY step) AS order_purchase_timestamp,
       last(event_time ORDER BY step) FILTER (event_type = 'PAYMENT_APPROVED') AS order_approved_at,
       last(event_time ORDER BY step) FILTER (event_type = 'SELLER_SHIPPING_DEADLINE_SET') AS shipping_limit_date,
       last(event_time ORDER BY step) FILTER (event_type = 'SHIPPED_TO_CARRIER') AS order_delivered_carrier_date,
       last(event_time ORDER BY step) FILTER (event_type = 'DELIVERED_TO_CUSTOMER') AS order_delivered_customer_date,
       any_value(estimate ORDER BY step) AS order_estimated_delivery_date,
       last(payment_type ORDER BY step) FILTER (event_type = 'PAYMENT_APPROVED') AS payment_type,
       last(payment_value ORDER BY step) FILTER (event_type = 'PAYMENT_APPROVED') AS payment_value,
       any_value(total_price ORDER BY step) AS total_price,
       any_value(total_freight ORDER BY step) AS total_freight,
       last(review_score ORDER BY step) FILTER (event_type = 'REVIEW_CREATED') AS review_score,
       last(event_time ORDER BY step) AS last_event_time,
       {customer_state: any_value(customer_state ORDER BY step),
        seller_state: any_value(seller_state ORDER BY step),
        is_reviewed: bool_or(event_type = 'REVIEW_CREATED'),
        last_received_at: max(consumed_at)} AS extra
FROM steps
GROUP BY replay, order_id

-- uses: enriched_orders, id_maps, valid_times
-- What replaying the exports' events in time order leaves for each order.
WITH replayed AS (
    SELECT order_id, seller_id, time AS estimate,
           unnest(['ORDER_CREATED', 'PAYMENT_APPROVED', 'SELLER_SHIPPING_DEADLINE_SET', 'SHIPPED_TO_CARRIER',
                   'DELIVERED_TO_CUSTOMER', 'ORDER_TERMINATED']) AS event_type,
           unnest([order_purchase_timestamp, order_approved_at, shipping_limit_date, order_delivered_carrier_date,
                   order_delivered_customer_date,
                   CASE WHEN original_order_status IN ('canceled', 'unavailable')
                        THEN order_purchase_timestamp END]) AS event_time
    FROM enriched_orders LEFT JOIN valid_times ON text = estimated_delivery_date
    WHERE estimated_delivery_date IS NULL OR time IS NOT NULL
    UNION ALL
    SELECT readable_id, NULL, NULL, event_type, time
    FROM (SELECT order_id, unnest(['REVIEW_CREATED', 'REVIEW_ANSWERED']) AS event_type,
                 unnest([review_creation_date, review_answer_timestamp]) AS text
          FROM raw_reviews)
    JOIN valid_times USING (text)
    JOIN id_maps ON id_column = 'order_id' AND original_id = order_id
)
SELECT order_id,
       max(seller_id) AS seller_id,
       last(event_type ORDER BY event_time, event_type) AS last_type,
       CASE WHEN first(event_type ORDER BY event_time, event_type) = 'ORDER_CREATED'
            THEN min(event_time) END AS purchase,
       max(event_time) FILTER (event_type = 'DELIVERED_TO_CUSTOMER') AS delivery,
       any_value(estimate ORDER BY event_time, event_type, estimate) AS estimate
FROM replayed
WHERE order_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY order_id

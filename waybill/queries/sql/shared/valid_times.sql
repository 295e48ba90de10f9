-- Every text in the exports' time columns that is a real YYYY-MM-DD HH:MM:SS, with that time.
SELECT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS time
FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM raw_orders
    UNION SELECT shipping_limit_date FROM raw_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM raw_reviews
)
WHERE CAST(try_strptime(text, '%Y-%m-%d %H:%M:%S') AS VARCHAR) = text

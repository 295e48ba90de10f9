-- The readable id of every non-blank id in the exports.
SELECT id_column, original_id,
       printf('%s-%06d', prefix, row_number() OVER (PARTITION BY id_column ORDER BY original_id)) AS readable_id
FROM (
    SELECT 'order_id' AS id_column, 'ORD' AS prefix, order_id AS original_id FROM raw_orders
    UNION SELECT 'customer_id', 'CUST', customer_id FROM raw_customers
    UNION SELECT 'customer_unique_id', 'CU', customer_unique_id FROM raw_customers
    UNION SELECT 'seller_id', 'SEL', seller_id FROM raw_sellers
    UNION SELECT 'product_id', 'PROD', product_id FROM raw_products
    UNION SELECT 'review_id', 'REV', review_id FROM raw_reviews
)
WHERE regexp_matches(original_id, '[^\s\pZ]')

WITH foreign_keys(child_table, child_column) AS (
    VALUES ('raw_items', 'order_id'), ('raw_payments', 'order_id'), ('raw_reviews', 'order_id'),
           ('raw_orders', 'customer_id'), ('raw_items', 'seller_id'), ('raw_items', 'product_id'),
           ('raw_products', 'product_category_name')
), children AS (
    SELECT 'raw_items' AS child_table, 'order_id' AS child_column, order_id AS id FROM raw_items
    UNION ALL SELECT 'raw_payments', 'order_id', order_id FROM raw_payments
    UNION ALL SELECT 'raw_reviews', 'order_id', order_id FROM raw_reviews
    UNION ALL SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_items', 'seller_id', seller_id FROM raw_items
    UNION ALL SELECT 'raw_items', 'product_id', product_id FROM raw_items
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
), parents AS (
    SELECT 'order_id' AS child_column, order_id AS id, count(*) AS matches FROM raw_orders GROUP BY ALL
    UNION ALL SELECT 'customer_id', customer_id, count(*) FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'seller_id', seller_id, count(*) FROM raw_sellers GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, count(*) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'product_category_name', product_category_name, count(*) FROM raw_translations GROUP BY ALL
)
SELECT child_table, child_column, count(is_filled) AS child_rows,
       count(*) FILTER (NOT is_filled) AS blank_rows,
       count(*) FILTER (is_filled AND matches IS NULL) AS orphan_rows,
       count(*) FILTER (is_filled AND matches > 1) AS ambiguous_rows,
       count(DISTINCT id) FILTER (is_filled AND matches IS NULL) AS orphan_keys
FROM foreign_keys
LEFT JOIN (SELECT *, coalesce(regexp_matches(id, '[^\s\pZ]'), false) AS is_filled FROM children)
    USING (child_table, child_column)
LEFT JOIN parents USING (child_column, id)
GROUP BY ALL

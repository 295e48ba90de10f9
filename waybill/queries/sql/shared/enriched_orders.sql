-- uses: id_maps, item_totals, payment_totals, valid_times
SELECT (SELECT readable_id FROM id_maps WHERE id_column = 'order_id' AND original_id = o.order_id) AS order_id,
       (SELECT readable_id FROM id_maps
        WHERE id_column = 'customer_id' AND original_id = o.customer_id) AS customer_id,
       (SELECT readable_id FROM id_maps
        WHERE id_column = 'customer_unique_id' AND original_id = c.customer_unique_id) AS customer_unique_id,
       (SELECT readable_id FROM id_maps WHERE id_column = 'seller_id' AND original_id = i.seller_id) AS seller_id,
       (SELECT readable_id FROM id_maps
        WHERE id_column = 'product_id' AND original_id = i.product_id) AS product_id,
       nullif(customer_city, '') AS customer_city,
       nullif(customer_state, '') AS customer_state,
       nullif(seller_city, '') AS seller_city,
       nullif(seller_state, '') AS seller_state,
       nullif(product_category_name_english, '') AS product_category,
       nullif(o.order_id, '') AS original_order_id,
       nullif(o.customer_id, '') AS original_customer_id,
       i.seller_id AS original_seller_id,
       i.product_id AS original_product_id,
       nullif(order_status, '') AS original_order_status,
       nullif(order_estimated_delivery_date, '') AS estimated_delivery_date,
       total_price, total_freight, item_count, payment_type, payment_value, payment_installments,
       (SELECT time FROM valid_times WHERE text = o.order_purchase_timestamp) AS order_purchase_timestamp,
       (SELECT time FROM valid_times WHERE text = o.order_approved_at) AS order_approved_at,
       i.shipping_limit_date,
       (SELECT time FROM valid_times WHERE text = o.order_delivered_carrier_date) AS order_delivered_carrier_date,
       (SELECT time FROM valid_times WHERE text = o.order_delivered_customer_date) AS order_delivered_customer_date
FROM raw_orders o
LEFT JOIN item_totals i ON i.order_id = o.order_id
LEFT JOIN payment_totals m ON m.order_id = o.order_id
LEFT JOIN raw_customers c ON nullif(c.customer_id, '') = o.customer_id
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_translations t ON nullif(t.product_category_name, '') = p.product_category_name

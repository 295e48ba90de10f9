-- uses: valid_times
SELECT order_id,
       any_value(nullif(seller_id, '') ORDER BY order_item_id NULLS LAST, seller_id) AS seller_id,
       any_value(nullif(product_id, '') ORDER BY order_item_id NULLS LAST, product_id) AS product_id,
       min(time) AS shipping_limit_date,
       count(order_item_id)::INT AS item_count,
       sum(coalesce(price, 0))::DECIMAL(18, 2) AS total_price,
       sum(coalesce(freight_value, 0))::DECIMAL(18, 2) AS total_freight
FROM raw_items LEFT JOIN valid_times ON text = shipping_limit_date
WHERE order_id <> ''
GROUP BY order_id

-- uses: folded_orders
SELECT order_id,
       coalesce(s.customer_id, f.customer_id) AS customer_id,
       coalesce(s.seller_id, f.seller_id) AS seller_id,
       coalesce(s.product_id, f.product_id) AS product_id,
       coalesce(f.status, s.status) AS status,
       if(s.order_id IS NULL, f.order_purchase_timestamp, s.order_purchase_timestamp) AS order_purchase_timestamp,
       coalesce(f.order_approved_at, s.order_approved_at) AS order_approved_at,
       coalesce(f.shipping_limit_date, s.shipping_limit_date) AS shipping_limit_date,
       coalesce(f.order_delivered_carrier_date, s.order_delivered_carrier_date) AS order_delivered_carrier_date,
       coalesce(f.order_delivered_customer_date, s.order_delivered_customer_date) AS order_delivered_customer_date,
       coalesce(s.order_estimated_delivery_date, f.order_estimated_delivery_date) AS order_estimated_delivery_date,
       if(f.order_approved_at IS NULL, s.payment_type, f.payment_type) AS payment_type,
       if(f.order_approved_at IS NULL, s.payment_value, f.payment_value) AS payment_value,
       coalesce(s.total_price, f.total_price) AS total_price,
       coalesce(s.total_freight, f.total_freight) AS total_freight,
       if(f.extra.is_reviewed, f.review_score, s.review_score) AS review_score,
       coalesce(f.last_event_time, s.last_event_time) AS last_event_time
FROM stored_orders s
FULL JOIN (SELECT * FROM folded_orders WHERE replay = 'feed by arrival') f USING (order_id)

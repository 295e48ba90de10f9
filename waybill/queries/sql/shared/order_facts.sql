-- Stored order state under short names, with lateness and both measures of delivery time.
SELECT order_id, seller_id, status, total_price, review_score,
       order_purchase_timestamp AS purchase,
       order_approved_at AS approval,
       shipping_limit_date AS deadline,
       order_delivered_carrier_date AS carrier,
       order_delivered_customer_date AS delivery,
       order_estimated_delivery_date AS estimate,
       coalesce(delivery > estimate, false) AS is_late,
       (delivery::DATE - purchase::DATE)::INT AS calendar_days,
       (epoch(delivery) - epoch(purchase)) / 86400 AS elapsed_days
FROM stored_orders

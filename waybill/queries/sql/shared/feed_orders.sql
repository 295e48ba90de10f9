-- uses: folded_orders
-- The orders of the feed, in arrival order, under short names.
SELECT order_id, status, extra.customer_state, extra.seller_state,
       order_purchase_timestamp AS purchase,
       order_delivered_customer_date AS delivery,
       coalesce(delivery > order_estimated_delivery_date, false) AS is_late,
       delivery::DATE - purchase::DATE AS calendar_days
FROM folded_orders
WHERE replay = 'feed by arrival'

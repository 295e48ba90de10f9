-- uses: order_facts
SELECT order_id, coalesce(seller_id, '') AS seller_id, purchase AS created_ts, delivery AS delivered_ts,
       estimate AS estimated_ts, calendar_days AS delivery_days, elapsed_days, is_late::INT AS is_late
FROM order_facts
WHERE delivery IS NOT NULL

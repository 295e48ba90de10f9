SELECT order_id, row_number() OVER (ORDER BY last_event_time DESC NULLS LAST, order_id)::INT AS recent_rank,
       customer_id, seller_id, status, last_event_time, payment_value, review_score
FROM stored_orders
QUALIFY recent_rank <= 50

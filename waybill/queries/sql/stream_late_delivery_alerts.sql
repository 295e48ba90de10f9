-- uses: complete_events
SELECT order_id, seq AS arrival_seq, event_time AS delivered_at, promised_at,
       (event_time::DATE - promised_at::DATE)::INT AS days_late
FROM (SELECT order_id, seq, event_time, event_type,
             coalesce(order_estimated_delivery_date,
                      first_value(estimate IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY seq)) AS promised_at
      FROM complete_events LEFT JOIN stored_orders USING (order_id))
WHERE event_type = 'DELIVERED_TO_CUSTOMER' AND event_time > promised_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1

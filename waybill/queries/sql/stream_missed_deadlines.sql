-- uses: complete_events
SELECT order_id, min(event_time) FILTER (event_type = 'SELLER_SHIPPING_DEADLINE_SET') AS deadline_at,
       min(event_time) FILTER (event_type = 'SHIPPED_TO_CARRIER') AS shipped_at,
       if(shipped_at IS NULL, 'not_shipped', 'shipped_late') AS breach
FROM complete_events
GROUP BY order_id
HAVING bool_or(event_type = 'ORDER_CREATED') AND NOT bool_or(event_type = 'ORDER_TERMINATED')
   AND deadline_at < (SELECT max(consumed_at) FROM complete_events)
   AND coalesce(shipped_at > deadline_at, true)

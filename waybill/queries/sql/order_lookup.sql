SELECT request_id, typed AS order_id, s.order_id IS NOT NULL AS found, s.* EXCLUDE (order_id, updated_at)
FROM (SELECT request_id, regexp_replace(order_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS typed FROM tracking_requests)
LEFT JOIN stored_orders s ON s.order_id = typed
WHERE typed <> ''

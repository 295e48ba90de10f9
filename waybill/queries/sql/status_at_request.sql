-- uses: complete_events
SELECT request_id, typed AS order_id, coalesce(e.order_id, s.order_id) IS NOT NULL AS found,
       coalesce(e.status, s.status) AS status,
       (epoch_us(requested_at) - epoch_us(coalesce(consumed_at, updated_at))) / 3.6e9 AS hours_since_update
FROM (SELECT *, regexp_replace(order_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS typed FROM tracking_requests)
LEFT JOIN stored_orders s ON s.order_id = typed
LEFT JOIN complete_events e ON e.order_id = typed AND consumed_at <= requested_at
WHERE typed <> ''
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1

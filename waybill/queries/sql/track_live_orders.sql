-- uses: merged_orders
SELECT typed AS order_id,
       count(arrival_seq) OVER (PARTITION BY typed ORDER BY arrival_seq) AS entry_number,
       state.order_id IS NOT NULL AS found,
       status,
       count(arrival_seq) OVER (PARTITION BY typed) AS entry_count,
       first_value(event_type) OVER (PARTITION BY typed ORDER BY arrival_seq DESC) AS last_event_type,
       event_id, event_time, event_type, payload_json, consumed_at
FROM (SELECT DISTINCT regexp_replace(order_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS typed FROM tracking_requests)
LEFT JOIN merged_orders state ON state.order_id = typed
LEFT JOIN order_events ON order_events.order_id = state.order_id
WHERE typed <> ''

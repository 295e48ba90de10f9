SELECT order_id, count(arrival_seq) OVER (PARTITION BY order_id ORDER BY arrival_seq) AS entry_number,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(coalesce(status, '')), '_')], ' ') AS status_label,
       last_event_time, event_id, event_time,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(coalesce(event_type, '')), '_')], ' ')
           AS event_label
FROM stored_orders LEFT JOIN order_events USING (order_id)
WHERE order_id IN (SELECT regexp_replace(order_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FROM tracking_requests)

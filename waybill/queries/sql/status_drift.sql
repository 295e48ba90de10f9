-- uses: complete_events
SELECT order_id, last(status ORDER BY seq) AS arrival_status,
       last(status ORDER BY event_time, event_type) AS time_status,
       coalesce(any_value(lifecycle_status ORDER BY event_time DESC, event_type DESC), 'EVENT_RECEIVED')
           AS kept_status
FROM complete_events
GROUP BY order_id
HAVING NOT (arrival_status = time_status AND arrival_status = kept_status)

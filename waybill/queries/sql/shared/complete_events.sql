-- uses: typed_events
SELECT *
FROM typed_events
WHERE origin = 'feed'
  AND event_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL AND order_id IS NOT NULL

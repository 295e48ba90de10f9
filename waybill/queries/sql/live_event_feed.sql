SELECT arrival_seq, row_number() OVER (ORDER BY event_time DESC NULLS LAST, arrival_seq)::INT AS feed_rank,
       event_id, event_time, event_type, order_id, payload_json, consumed_at
FROM order_events
QUALIFY feed_rank <= 50

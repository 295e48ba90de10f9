-- uses: first_copies
SELECT event_id, seq AS arrival_seq, event_time, event_type, order_id, payload_json FROM first_copies

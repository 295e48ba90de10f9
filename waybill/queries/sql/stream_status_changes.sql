-- uses: complete_events
SELECT seq AS arrival_seq, order_id, event_time, lag(status) OVER (PARTITION BY order_id ORDER BY seq) AS old_status,
       status AS new_status
FROM complete_events
QUALIFY old_status IS DISTINCT FROM new_status

SELECT event_id, count(*) AS copies, count(DISTINCT (event_time, event_type, order_id, payload_json)) AS variants,
       min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq,
       min(consumed_at) AS first_consumed_at, max(consumed_at) AS last_consumed_at
FROM order_events
WHERE event_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1

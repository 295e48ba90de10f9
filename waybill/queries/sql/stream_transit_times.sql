-- uses: first_copies
SELECT d.event_id, d.order_id, s.event_time AS shipped_at, d.event_time AS delivered_at,
       (epoch(d.event_time) - epoch(s.event_time)) / 3600 AS transit_hours
FROM (SELECT * FROM first_copies WHERE event_type = 'DELIVERED_TO_CUSTOMER') d
ASOF LEFT JOIN (SELECT * FROM first_copies WHERE event_type = 'SHIPPED_TO_CARRIER') s
            ON s.order_id = d.order_id AND d.event_time >= s.event_time

SELECT row_number() OVER (ORDER BY event_time, event_type, order_id, event_id, payload_json) AS publish_position, *
FROM (SELECT nullif(event_id, '') AS event_id, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time,
             nullif(event_type, '') AS event_type, nullif(order_id, '') AS order_id,
             nullif(payload_json, '') AS payload_json
      FROM order_events)

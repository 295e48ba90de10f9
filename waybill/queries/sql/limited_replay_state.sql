-- uses: complete_events
SELECT order_id, count(*) AS events_applied, last(status ORDER BY place) AS status,
       last(event_time ORDER BY place) AS last_event_time
FROM (SELECT *, row_number() OVER (ORDER BY event_time, event_type, order_id, seq) AS place
      FROM complete_events
      QUALIFY place <= ceil(count(*) OVER () / 2))
GROUP BY order_id

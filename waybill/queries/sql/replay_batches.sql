SELECT (place + 49) // 50 AS batch_number, count(*) AS batch_events, max(place) AS published_events,
       any_value(total) AS total_events, last(event_time ORDER BY place) AS last_event_time
FROM (SELECT event_time, row_number() OVER (ORDER BY event_time NULLS LAST) AS place, count(*) OVER () AS total
      FROM order_events)
GROUP BY 1

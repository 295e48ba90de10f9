-- uses: complete_events
SELECT order_id, row_number() OVER in_time AS period_number, status, event_time AS valid_from,
       lead(event_time) OVER in_time AS valid_to
FROM (SELECT * FROM complete_events
      WHERE lifecycle_status IS NOT NULL
      QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY event_time, event_type))
WINDOW in_time AS (PARTITION BY order_id ORDER BY event_time, event_type)

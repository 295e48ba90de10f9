-- uses: complete_events
SELECT * FROM complete_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1

-- uses: complete_events
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS arrival_count,
       count(DISTINCT event_id) AS event_count
FROM complete_events
GROUP BY ALL

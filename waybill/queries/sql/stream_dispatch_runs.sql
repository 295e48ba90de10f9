-- uses: complete_events
WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY seller_id ORDER BY event_time) + INTERVAL 6 HOURS
                  AS follows_pause
    FROM complete_events
    WHERE event_type = 'SHIPPED_TO_CARRIER' AND seller_id IS NOT NULL
)
SELECT seller_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS arrival_count,
       count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY seller_id ORDER BY event_time) AS run FROM pauses)
GROUP BY seller_id, run

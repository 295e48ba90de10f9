-- uses: first_copies
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(gap) / 3600 AS mean_hours, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS from_share
FROM (SELECT order_id, event_type AS from_type, lead(event_type) OVER in_time AS to_type,
             epoch(lead(event_time) OVER in_time) - epoch(event_time) AS gap
      FROM first_copies
      WINDOW in_time AS (PARTITION BY order_id ORDER BY event_time, event_type))
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type

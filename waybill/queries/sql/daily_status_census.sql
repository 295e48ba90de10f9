-- uses: complete_events
WITH calendar AS (
    SELECT unnest(generate_series(min(consumed_at)::DATE, max(consumed_at)::DATE, INTERVAL 1 DAY))::DATE
               AS census_date
    FROM complete_events
)
SELECT census_date, status, count(*) AS order_count
FROM (SELECT census_date, last(status ORDER BY event_time, event_type) AS status
      FROM calendar JOIN complete_events ON event_time::DATE <= census_date
      WHERE lifecycle_status IS NOT NULL
      GROUP BY census_date, order_id)
GROUP BY ALL

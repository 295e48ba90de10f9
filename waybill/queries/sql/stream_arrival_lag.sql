-- uses: complete_events
SELECT consumed_at::DATE AS consumed_date, count(*) AS arrival_count,
       count(*) FILTER (lag_seconds > 3600) AS delayed_count, count(*) FILTER (lag_seconds < 0) AS future_count,
       count(*) FILTER (event_time < newest) AS out_of_order_count, max(lag_seconds) AS max_lag_seconds
FROM (SELECT *, (epoch_us(consumed_at) - epoch_us(event_time)) / 1e6 AS lag_seconds,
             max(event_time) OVER (PARTITION BY order_id ORDER BY seq) AS newest
      FROM complete_events)
GROUP BY 1

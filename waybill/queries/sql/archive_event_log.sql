-- uses: first_copies
SELECT date_trunc('month', event_time)::DATE AS event_month, count(*) AS event_count,
       count(DISTINCT order_id) AS order_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, coalesce(sum(length(payload_json)), 0)::BIGINT AS payload_chars
FROM first_copies
GROUP BY 1

-- uses: checked_messages
SELECT order_id, count(*) AS timeline_entries, last(event_type ORDER BY seq) AS timeline_last_type,
       count(*) FILTER (seq = first_accepted) AS logged_events,
       last(status ORDER BY seq) FILTER (reject_reason IS NULL) AS status
FROM (SELECT *, min(seq) FILTER (reject_reason IS NULL) OVER (PARTITION BY event_id) AS first_accepted
      FROM checked_messages)
WHERE coalesce(reject_reason = 'bad_value', true)
GROUP BY order_id

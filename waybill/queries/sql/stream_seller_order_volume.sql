-- uses: first_copies
SELECT seller_id, period_start, count(*) AS created_events,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS order_value
FROM (SELECT *, event_time::DATE - unnest(range(7))::INT AS period_start FROM first_copies)
WHERE event_type = 'ORDER_CREATED' AND seller_id IS NOT NULL
GROUP BY ALL

-- uses: order_facts
WITH live AS (
    SELECT * FROM order_facts WHERE purchase IS NOT NULL AND status IS DISTINCT FROM 'TERMINATED'
), calendar AS (
    SELECT unnest(generate_series(min(purchase)::DATE, max(purchase)::DATE, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM live
)
SELECT backlog_date, count(order_id) AS open_orders,
       count(*) FILTER (estimate::DATE <= backlog_date) AS overdue_orders,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS open_value
FROM calendar
LEFT JOIN live ON purchase::DATE <= backlog_date AND coalesce(delivery::DATE, 'infinity') > backlog_date
GROUP BY ALL

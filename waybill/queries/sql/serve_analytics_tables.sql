-- uses: folded_orders
WITH facts AS (
    SELECT coalesce(seller_id, '') AS seller, extra.customer_state AS region,
           order_purchase_timestamp::DATE AS purchased, order_delivered_carrier_date AS shipped,
           order_delivered_customer_date::DATE AS delivered, delivered - purchased AS days,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM folded_orders
    WHERE replay = 'queue'
)
SELECT 'daily' AS report, day::VARCHAR AS row_key,
       count(*) FILTER (purchased = day) AS orders_created,
       NULL::BIGINT AS shipped_orders,
       count(*) FILTER (delivered = day) AS delivered_orders,
       count(*) FILTER (delivered = day AND is_late) AS late_deliveries,
       avg(days) FILTER (delivered = day) AS avg_delivery_days
FROM (SELECT *, unnest(list_distinct([purchased, delivered])) AS day FROM facts)
GROUP BY day
UNION ALL (
    SELECT 'seller', seller, NULL, count(shipped), count(delivered), count(*) FILTER (is_late), coalesce(avg(days), 0)
    FROM facts
    GROUP BY seller
    HAVING count(delivered) > 0
    ORDER BY count(*) FILTER (is_late) DESC, count(delivered) DESC, seller
    LIMIT 500
)
UNION ALL
SELECT 'region', region, NULL, NULL, count(*), count(*) FILTER (is_late), avg(days)
FROM facts
WHERE delivered IS NOT NULL AND region IS NOT NULL
GROUP BY region

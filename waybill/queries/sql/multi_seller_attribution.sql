-- uses: distinct_orders
WITH involved AS (
    SELECT is_late, unnest(list(DISTINCT seller_id)) AS seller, count(DISTINCT seller_id) AS sellers,
           first(seller_id ORDER BY order_item_id NULLS LAST, seller_id) AS credited
    FROM distinct_orders JOIN raw_items USING (order_id)
    WHERE delivery IS NOT NULL AND regexp_matches(seller_id, '[^\s\pZ]')
    GROUP BY order_id, is_late
)
SELECT seller AS seller_id, count(*) AS involved_orders, count(*) FILTER (is_late) AS involved_late,
       count(*) FILTER (seller = credited) AS credited_orders,
       count(*) FILTER (seller = credited AND is_late) AS credited_late,
       count(*) FILTER (sellers > 1) AS shared_orders
FROM involved
GROUP BY ALL

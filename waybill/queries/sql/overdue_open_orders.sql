-- uses: order_facts
SELECT order_id, coalesce(seller_id, '') AS seller_id,
       if(carrier IS NOT NULL, 'delivery', if(approval IS NOT NULL, 'shipment', 'payment')) AS waiting_for,
       (DATE '2025-03-01' - estimate::DATE)::INT AS days_overdue,
       row_number() OVER (PARTITION BY coalesce(seller_id, '') ORDER BY estimate::DATE, order_id) AS seller_priority
FROM order_facts
WHERE delivery IS NULL AND estimate < TIMESTAMP '2025-03-01' AND status IS DISTINCT FROM 'TERMINATED'

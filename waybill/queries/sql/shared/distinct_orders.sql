-- uses: valid_times
-- One row per non-blank order id of the exports, with its person.
SELECT order_id,
       min(p.time) AS purchase,
       max(d.time) AS delivery,
       coalesce(max(d.time) > min(e.time), false) AS is_late,
       min(customer_unique_id) AS person
FROM raw_orders o
LEFT JOIN valid_times p ON p.text = order_purchase_timestamp
LEFT JOIN valid_times d ON d.text = order_delivered_customer_date
LEFT JOIN valid_times e ON e.text = order_estimated_delivery_date
LEFT JOIN (SELECT * FROM raw_customers
           WHERE regexp_matches(customer_id, '[^\s\pZ]') AND regexp_matches(customer_unique_id, '[^\s\pZ]')) c
       ON c.customer_id = o.customer_id
WHERE regexp_matches(order_id, '[^\s\pZ]')
GROUP BY order_id

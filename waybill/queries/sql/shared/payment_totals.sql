SELECT order_id,
       sum(coalesce(payment_value, 0))::DECIMAL(18, 2) AS payment_value,
       string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) FILTER (payment_type <> '') AS payment_type,
       max(payment_installments) AS payment_installments
FROM raw_payments
WHERE order_id <> ''
GROUP BY order_id

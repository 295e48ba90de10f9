SELECT order_id, amount_due, amount_paid,
       (coalesce(amount_paid, 0) - coalesce(amount_due, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN amount_paid IS NULL THEN 'no_payment'
            WHEN amount_due IS NULL THEN 'no_items'
            WHEN amount_paid > amount_due THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM (SELECT order_id, (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(18, 2) AS amount_due
      FROM raw_items GROUP BY ALL)
FULL JOIN (SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS amount_paid
           FROM raw_payments GROUP BY ALL) USING (order_id)
WHERE regexp_matches(order_id, '[^\s\pZ]') AND amount_due IS DISTINCT FROM amount_paid

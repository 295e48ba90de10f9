-- uses: order_facts
SELECT order_id, anomaly, (epoch_us(step) - epoch_us(next_step)) // 1000000 AS gap_seconds
FROM (
    SELECT order_id,
           unnest(['approved_before_purchase', 'shipped_before_approval', 'delivered_before_shipment',
                   'delivered_before_purchase']) AS anomaly,
           unnest([purchase, approval, carrier, purchase]) AS step,
           unnest([approval, carrier, delivery, delivery]) AS next_step
    FROM order_facts
)
WHERE next_step < step
UNION ALL SELECT order_id, 'missing_purchase', NULL FROM order_facts WHERE purchase IS NULL
UNION ALL SELECT order_id, 'delivered_without_shipment', NULL FROM order_facts
          WHERE delivery IS NOT NULL AND carrier IS NULL

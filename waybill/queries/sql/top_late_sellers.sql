-- uses: seller_totals
SELECT seller_id, seller_rank, delivered_orders, late_deliveries,
       (coalesce(sign(total_days) * ((20 * abs(total_days) + timed_orders) // (2 * timed_orders)), 0)::BIGINT
        * 0.1)::DECIMAL(18, 1) AS avg_delivery_days
FROM seller_totals
WHERE seller_rank <= 20

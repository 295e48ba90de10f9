-- uses: seller_totals
SELECT seller_id, seller_rank, delivered_orders, late_deliveries, coalesce(mean_days, 0) AS avg_delivery_days
FROM seller_totals
WHERE seller_rank <= 500

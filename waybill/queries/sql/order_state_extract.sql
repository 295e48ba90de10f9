-- uses: order_facts
SELECT order_id, coalesce(seller_id, '') AS seller_id, purchase AS created_ts, delivery AS delivered_ts,
       estimate AS estimated_ts, purchase::DATE AS created_date, delivery::DATE AS delivered_date
FROM order_facts

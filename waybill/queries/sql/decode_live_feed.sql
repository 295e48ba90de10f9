-- uses: checked_messages
SELECT seq AS message_seq, event_id, event_time, event_type, order_id,
       CASE json_type(message, 'payload_json') WHEN 'VARCHAR' THEN 'text' WHEN 'OBJECT' THEN 'object' ELSE 'none' END
           AS payload_form,
       lifecycle_status AS status, customer_id, seller_id, product_id, texts['customer_city'] AS customer_city,
       customer_state, texts['product_category'] AS product_category, estimate AS estimated_delivery_date,
       total_price, total_freight,
       CASE WHEN numbers['item_count']::DOUBLE % 1 = 0 THEN try_cast(numbers['item_count'] AS INT) END AS item_count,
       payment_type, payment_value,
       CASE WHEN numbers['payment_installments']::DOUBLE % 1 = 0
            THEN try_cast(numbers['payment_installments'] AS INT) END AS payment_installments,
       texts['terminal_status'] AS terminal_status, texts['review_id'] AS review_id, review_score
FROM checked_messages
WHERE coalesce(reject_reason = 'bad_value', true)

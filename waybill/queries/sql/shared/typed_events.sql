-- uses: statuses
-- The rows of the feed and of the queue, told apart by origin, with their typed payload values.
WITH bodies AS (
    SELECT *, try_cast(regexp_replace(body, '":\s*NaN', '": null', 'g') AS JSON) AS message FROM order_messages
), arrivals AS (
    SELECT 'feed' AS origin, arrival_seq AS seq, consumed_at, NULL::JSON AS message,
           event_id, event_time, event_type, order_id, payload_json
    FROM order_events
    UNION ALL
    SELECT 'queue', message_seq, received_at, message, message ->> 'event_id',
           CASE WHEN try_strptime(message ->> 'event_time', '%Y-%m-%d %H:%M:%S')::VARCHAR = (message ->> 'event_time')
                THEN try_cast(message ->> 'event_time' AS TIMESTAMP) END,
           message ->> 'event_type', message ->> 'order_id', coalesce(message ->> 'payload_json', '{}')
    FROM bodies
), entries AS (
    SELECT *, try_cast(payload_json AS JSON) AS payload,
           list_reverse(json_keys(payload)) AS keys_backwards,
           list_reverse(payload -> '$.*') AS values_backwards,
           [{key: key, value: values_backwards[list_position(keys_backwards, key)]}
            FOR key IN list_distinct(keys_backwards)] AS last_entries
    FROM arrivals
), kinds AS (
    SELECT *,
           [e.key FOR e IN last_entries IF json_type(e.value) <> 'NULL'] AS given_keys,
           map_from_entries([(e.key, e.value ->> '$') FOR e IN last_entries
                             IF json_type(e.value) = 'VARCHAR']) AS texts,
           map_from_entries([(e.key, e.value ->> '$') FOR e IN last_entries
                             IF json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers
    FROM entries
)
SELECT kinds.*, lifecycle_status, coalesce(lifecycle_status, 'EVENT_RECEIVED') AS status,
       texts['customer_id'] AS customer_id, texts['seller_id'] AS seller_id, texts['product_id'] AS product_id,
       texts['customer_state'] AS customer_state, texts['seller_state'] AS seller_state,
       texts['payment_type'] AS payment_type,
       CASE WHEN try_strptime(texts['estimated_delivery_date'], '%Y-%m-%d %H:%M:%S')::VARCHAR
                 = texts['estimated_delivery_date']
            THEN try_cast(texts['estimated_delivery_date'] AS TIMESTAMP) END AS estimate,
       try_cast(numbers['total_price'] AS DECIMAL(18, 2)) AS total_price,
       try_cast(numbers['total_freight'] AS DECIMAL(18, 2)) AS total_freight,
       try_cast(numbers['payment_value'] AS DECIMAL(18, 2)) AS payment_value,
       CASE WHEN numbers['review_score']::DOUBLE % 1 = 0
            THEN try_cast(numbers['review_score'] AS INT) END AS review_score
FROM kinds LEFT JOIN statuses USING (event_type)

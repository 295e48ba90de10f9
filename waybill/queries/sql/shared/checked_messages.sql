-- uses: typed_events
SELECT *,
       CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN event_id IS NULL OR (message ->> 'event_time') IS NULL OR event_type IS NULL OR order_id IS NULL
                THEN 'missing_field'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
            WHEN 'total_price' IN given_keys AND numbers['total_price'] IS NULL
              OR 'total_freight' IN given_keys AND numbers['total_freight'] IS NULL
              OR 'estimated_delivery_date' IN given_keys AND estimate IS NULL
              OR event_type = 'PAYMENT_APPROVED' AND 'payment_value' IN given_keys AND numbers['payment_value'] IS NULL
              OR event_type = 'REVIEW_CREATED' AND 'review_score' IN given_keys
                 AND numbers['review_score']::DOUBLE % 1 IS DISTINCT FROM 0
                THEN 'bad_value'
       END AS reject_reason
FROM typed_events
WHERE origin = 'queue'

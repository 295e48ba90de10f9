SELECT *
FROM (VALUES ('ORDER_CREATED', 'CREATED'),
             ('PAYMENT_APPROVED', 'APPROVED'),
             ('SELLER_SHIPPING_DEADLINE_SET', 'SELLER_DEADLINE_SET'),
             ('SHIPPED_TO_CARRIER', 'SHIPPED'),
             ('DELIVERED_TO_CUSTOMER', 'DELIVERED'),
             ('ORDER_TERMINATED', 'TERMINATED')) AS statuses(event_type, lifecycle_status)

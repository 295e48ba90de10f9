"""Order lifecycle event types and the statuses they map to."""

ORDER_CREATED = "ORDER_CREATED"
PAYMENT_APPROVED = "PAYMENT_APPROVED"
SELLER_SHIPPING_DEADLINE_SET = "SELLER_SHIPPING_DEADLINE_SET"
SHIPPED_TO_CARRIER = "SHIPPED_TO_CARRIER"
DELIVERED_TO_CUSTOMER = "DELIVERED_TO_CUSTOMER"
ORDER_TERMINATED = "ORDER_TERMINATED"
REVIEW_CREATED = "REVIEW_CREATED"
REVIEW_ANSWERED = "REVIEW_ANSWERED"

# The order status set by each lifecycle event.
STATUS_BY_EVENT_TYPE = {
    ORDER_CREATED: "CREATED",
    PAYMENT_APPROVED: "APPROVED",
    SELLER_SHIPPING_DEADLINE_SET: "SELLER_DEADLINE_SET",
    SHIPPED_TO_CARRIER: "SHIPPED",
    DELIVERED_TO_CUSTOMER: "DELIVERED",
    ORDER_TERMINATED: "TERMINATED",
}

# Fallback status for any other event type, such as a review.
OTHER_EVENT_STATUS = "EVENT_RECEIVED"

# Source system statuses for orders that will never be delivered.
TERMINAL_SHOP_STATUSES = ("canceled", "unavailable")

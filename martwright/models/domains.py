"""Accepted values for categorical columns from the source systems."""

# Loyalty tiers, lowest first.
TIERS = ("Bronze", "Silver", "Gold")

# Order statuses. Test orders are dropped in staging; refunds stay in the fact but not in revenue.
TEST = "test"
REFUNDED = "refunded"
ORDER_STATUSES = ("completed", "shipped", "delivered", REFUNDED)

# Clickstream event types.
PAGE_VIEW = "page_view"
SEARCH = "search"
ADD_TO_CART = "add_to_cart"
CHECKOUT_START = "checkout_start"
CHECKOUT_COMPLETE = "checkout_complete"
EVENT_TYPES = (PAGE_VIEW, SEARCH, ADD_TO_CART, CHECKOUT_START, CHECKOUT_COMPLETE)

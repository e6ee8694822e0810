"""Business vocabulary: dataset columns, statuses, event types and the closed
set of metric requests."""

# Required columns of each source dataset, in file order.
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "signup_date", "acquisition_channel", "country", "plan"),
    "orders": ("order_id", "customer_id", "order_date", "order_status", "amount"),
    "marketing_events": ("event_id", "customer_id", "event_date", "event_type", "channel"),
}

# Name of the raw table holding each dataset.
RAW_TABLES = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "marketing_events": "raw_marketing_events",
}

# Business date of each dataset.
DATE_COLUMNS = {"customers": "signup_date", "orders": "order_date", "marketing_events": "event_date"}

COMPLETED = "completed"
REVENUE_STATUSES = ("completed",)
ACTIVATION = "activation"
SIGNUP = "signup"
CLICK = "click"
PRO_PLAN = "pro"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# The approved metric-request vocabulary.
METRICS = ("revenue_by_channel", "customers_by_channel", "activation_rate", "repeat_purchase_rate")
GROUPINGS_BY_METRIC = {
    "revenue_by_channel": ("acquisition_channel", "overall"),
    "customers_by_channel": ("acquisition_channel", "overall"),
    "activation_rate": ("acquisition_channel", "overall"),
    "repeat_purchase_rate": ("signup_month", "overall"),
}
GROUPINGS = ("acquisition_channel", "signup_month", "overall")
CHANNELS = ("all", "organic", "paid_search", "paid_social", "referral")
KNOWN_CHANNELS = CHANNELS[1:]
REQUEST_FIELDS = ("metric", "group_by", "channel")

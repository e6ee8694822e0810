"""A small dirty sample built in the tests (made-up rows, not real customers).

It holds untidy text, a null channel, plan, status and amount, an unknown
customer ``Z``, a repeated activation and gaps in the calendar.
"""

from __future__ import annotations

import datetime as dt

from lifecycle_marts.sources.tables import SourceSet

CUSTOMERS = [
    ("A", "2025-01-30", " Organic ", "us", " PRO"),
    ("B", "2025-01-30", "referral\t", " ca", "starter"),
    ("C", "2025-02-01", "organic", "uk", None),
    ("D", "2025-02-01", None, "us", "pro"),
    ("E", "2025-02-03", "paid_social", "us", "starter"),
]
ORDERS = [
    ("1", "A", "2025-01-30", " Completed", "10.00"),
    ("2", "A", "2025-02-01", "completed", "30.00"),
    ("3", "B", "2025-02-01", "refunded", "50.00"),
    ("4", "D", "2025-02-04", "completed", "7.00"),
    ("5", "Z", "2025-02-04", "completed", "5.00"),
    ("6", "C", "2025-02-05", "completed", None),
    ("7", "B", "2025-02-05", None, "9.00"),
]
EVENTS = [
    ("1", "A", "2025-01-30", "signup", "organic"),
    ("2", "A", "2025-02-03", " ACTIVATION", "referral"),
    ("3", "A", "2025-02-03", "activation", "organic"),
    ("4", "B", "2025-02-03", "activation", "referral"),
    ("5", "Z", "2025-02-04", "activation", "organic"),
    ("6", "D", "2025-02-01", "activation", None),
]
LANDED = dt.datetime(2025, 2, 6, 12, 0, tzinfo=dt.timezone.utc)

CUSTOMER_SCHEMA = "customer_id string, signup_date string, acquisition_channel string, country string, plan string"
ORDER_SCHEMA = (
    "order_id string, customer_id string, order_date string, order_status string, amount string, "
    "ingested_at timestamp"
)
EVENT_SCHEMA = (
    "event_id string, customer_id string, event_date string, event_type string, channel string, "
    "ingested_at timestamp"
)


def dirty_sources(spark, customers=None, orders=None, events=None) -> SourceSet:
    customers = CUSTOMERS if customers is None else customers
    orders = ORDERS if orders is None else orders
    events = EVENTS if events is None else events
    return SourceSet(
        customers=spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        orders=spark.createDataFrame([(*r, LANDED) for r in orders], ORDER_SCHEMA),
        marketing_events=spark.createDataFrame([(*r, LANDED) for r in events], EVENT_SCHEMA),
    )


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)

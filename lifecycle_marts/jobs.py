"""Runnable entry points: one function per report or job, taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet`` or ``<name>.csv``:
``raw_customers``, ``raw_orders``, ``raw_marketing_events``, ``questions``,
``metric_requests`` and ``load_runs``.  Each function reads whole tables lazily
and returns a DataFrame.  Jobs that keep tables (build, loads, streams, merges)
take the folder as ``target`` and resume from what it holds; without one they
use a fresh folder of the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lifecycle_marts.functions.vocabulary import RAW_TABLES
from lifecycle_marts.model import LifecycleModel
from lifecycle_marts.operators import (
    activity, attribution, incremental, intents, journeys, marts, metrics, models, monitoring, quality, repurchase, requests, staging,
)
from lifecycle_marts.operators.joins import checked_join
from lifecycle_marts.plans import batch_build as build_plan
from lifecycle_marts.plans import drift as drift_plan
from lifecycle_marts.plans import customer_store, erasure, growth_refresh
from lifecycle_marts.plans import incremental_load as load_plan
from lifecycle_marts.plans import order_state as order_state_plan
from lifecycle_marts.plans import quarantine_build as quarantine_plan
from lifecycle_marts.publication import published
from lifecycle_marts.sources.tables import read_sources, read_table, source_schema_check as schema_check, stored_format, table_path
from lifecycle_marts.streaming import growth
from lifecycle_marts.streaming import jobs as streams
from lifecycle_marts.workspace import latest_version, new_work_dir, read_latest


def load_model(spark: SparkSession, source_dir: str) -> LifecycleModel:
    """Lazy staged tables, dimension and facts over the raw tables in ``source_dir``."""
    return LifecycleModel(read_sources(spark, source_dir))


# Staging and the star schema.

def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer records typed and tidied, every row kept."""
    return load_model(spark, source_dir).customers


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order records with parsed dates and amounts and tidy statuses, every row kept."""
    return load_model(spark, source_dir).orders


def stage_marketing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw marketing events with parsed dates and tidy types and channels, every row kept."""
    return load_model(spark, source_dir).events


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension: one survivor row per customer id, with signup month and pro flag."""
    return load_model(spark, source_dir).dim


def fct_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact: every staged order with recognised revenue and a completed flag."""
    return load_model(spark, source_dir).fct_order


def fct_marketing_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketing-event fact: every staged event with signup and activation flags."""
    return load_model(spark, source_dir).fct_event


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes between consecutive delivered versions of each order (e.g. completed to refunded)."""
    return models.order_status_transitions(load_model(spark, source_dir).orders)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required columns per source, found from the schemas without reading data."""
    return schema_check(spark, read_sources(spark, source_dir))


def staging_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw date or amount that staging could not parse, so a build can fail on it."""
    return staging.staging_audit(read_sources(spark, source_dir))


# Marts.

def activity_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last customer, order or event date."""
    m = load_model(spark, source_dir)
    return marts.activity_calendar(m.dim, m.orders, m.events).orderBy("date")


def daily_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily growth mart for every calendar day of the data, gaps filled with zeros."""
    m = load_model(spark, source_dir)
    return marts.daily_growth(m.dim, m.orders, m.events)


def daily_growth_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily growth mart over observed dates only, with the SQL mart's null rules."""
    m = load_model(spark, source_dir)
    return marts.daily_growth_observed(m.dim, m.orders, m.events)


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel mart: customers, orders, revenue and conversion per channel, top earner first."""
    m = load_model(spark, source_dir)
    return marts.channel_performance(m.dim, m.orders)


def customer_purchase_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first completed order, completed order count, purchaser flags."""
    m = load_model(spark, source_dir)
    return marts.customer_purchase_behavior(m.dim, m.orders)


def repeat_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The signup-cohort mart: purchase and repeat-purchase rates per signup month."""
    m = load_model(spark, source_dir)
    return marts.repeat_purchase(marts.customer_purchase_behavior(m.dim, m.orders))


def channel_month_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat-purchase cohorts per acquisition channel and signup month."""
    m = load_model(spark, source_dir)
    return marts.channel_month_cohorts(m.dim, m.orders)


def cohort_retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup cohort buying in each month after signup."""
    m = load_model(spark, source_dir)
    return marts.cohort_retention_curve(m.dim, m.orders)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per customer: orders, revenue, purchase dates, activation, events."""
    m = load_model(spark, source_dir)
    return marts.customer_summary(m.dim, m.orders, m.events)


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth measures per calendar month, each month of the activity range present."""
    m = load_model(spark, source_dir)
    return marts.monthly_growth(m.dim, m.orders, m.events)


def weekly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth measures per ISO week, each week of the activity range present."""
    m = load_model(spark, source_dir)
    return marts.weekly_growth(m.dim, m.orders, m.events)


def pro_share_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers on the pro plan and their share, per acquisition channel."""
    return marts.pro_share_by_channel(load_model(spark, source_dir).dim)


def daily_growth_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily acquisition, activation and revenue per customer channel."""
    m = load_model(spark, source_dir)
    return marts.daily_growth_by_channel(m.dim, m.orders, m.events)


def events_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows and distinct customers per event type."""
    return marts.events_by_type(load_model(spark, source_dir).events)


def orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct orders, amounts and missing amounts per order status."""
    return marts.orders_by_status(load_model(spark, source_dir).orders)


def activation_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from signup to first activation per channel, with 7/30-day shares and median."""
    m = load_model(spark, source_dir)
    return marts.activation_latency(m.dim, m.events)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the highest completed revenue, ranked."""
    m = load_model(spark, source_dir)
    return marts.top_customers_by_revenue(m.dim, m.orders, k=100)


def signup_event_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose signup events are missing or disagree with their signup date."""
    m = load_model(spark, source_dir)
    return marts.signup_event_reconciliation(m.dim, m.events)


def event_channel_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows per (customer channel, event channel) pair, showing attribution gaps."""
    m = load_model(spark, source_dir)
    return marts.event_channel_mismatch(m.dim, m.events)


# Active customers.

def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with a completed order in the trailing 30 days, per day."""
    return activity.rolling_active_customers(load_model(spark, source_dir).orders, n=30)


def rolling_active_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling 30-day active customers per acquisition channel and day."""
    m = load_model(spark, source_dir)
    return activity.rolling_active_by_channel(m.dim, m.orders, n=30)


def approx_daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers with any event per day (HLL sketches)."""
    return activity.approx_daily_active_customers(load_model(spark, source_dir).events)


def approx_rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate rolling 30-day active customers per day (merged HLL sketches)."""
    return activity.approx_rolling_active_customers(load_model(spark, source_dir).orders, n=30)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 completed order amount per channel."""
    m = load_model(spark, source_dir)
    return activity.approx_order_value_quantiles(m.dim, m.orders)


def approx_heavy_event_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers producing at least 1% of all events, such as test or bot accounts."""
    return activity.heavy_event_customers(load_model(spark, source_dir).events, share=0.01)


# Quality checks.

def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values repeated in staged customers, the order fact and the event fact."""
    m = load_model(spark, source_dir)
    return quality.check_unique(m.customers, m.fct_order, m.fct_event)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the dimension's customer id, signup date and channel."""
    return quality.check_not_null(load_model(spark, source_dir).dim)


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with a negative amount."""
    return quality.check_non_negative(load_model(spark, source_dir).fct_order)


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and events whose customer is not in the dimension."""
    m = load_model(spark, source_dir)
    return quality.check_references(m.dim, m.orders, m.events)


def check_many_to_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on more than one staged row, which would make the order join ambiguous."""
    return quality.check_many_to_one(load_model(spark, source_dir).customers)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten checks a build must pass before writing, with their violations."""
    m = load_model(spark, source_dir)
    return quality.quality_gate(m.raw, m.customers, m.dim, m.fct_order, m.fct_event)


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source ids delivered more than once, with the number of distinct versions."""
    return quality.duplicate_deliveries(read_sources(spark, source_dir))


# Metric requests.

def channel_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in scope per channel and table, as every metric request restricts them first."""
    m = load_model(spark, source_dir)
    return metrics.channel_scope_counts(m.dim, m.orders, m.events)


def revenue_by_channel(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Revenue and revenue per customer per channel within a channel scope, highest first."""
    m = load_model(spark, source_dir)
    return metrics.revenue_by_channel(m.dim, m.orders, channel)


def revenue_overall(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Total revenue and revenue per customer within a channel scope, as one row."""
    m = load_model(spark, source_dir)
    return metrics.revenue_overall(m.dim, m.orders, channel)


def customers_by_channel(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Customers per channel within a channel scope, largest first."""
    return metrics.customers_by_channel(load_model(spark, source_dir).dim, channel)


def customers_overall(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Customers within a channel scope, as one row."""
    return metrics.customers_overall(load_model(spark, source_dir).dim, channel)


def activation_by_channel(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Share of each channel's customers who ever activated, within a channel scope."""
    m = load_model(spark, source_dir)
    return metrics.activation_by_channel(m.dim, m.events, channel)


def activation_overall(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Signups, activations and activation rate within a channel scope, as one row."""
    m = load_model(spark, source_dir)
    return metrics.activation_overall(m.dim, m.events, channel)


def repeat_by_month(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """The signup-cohort mart within a channel scope."""
    m = load_model(spark, source_dir)
    return metrics.repeat_by_month(m.dim, m.orders, channel)


def repeat_overall(spark: SparkSession, source_dir: str, channel: str = "all") -> DataFrame:
    """Purchasers, repeat purchasers and repeat rate within a channel scope, as one row."""
    m = load_model(spark, source_dir)
    return metrics.repeat_overall(m.dim, m.orders, channel)


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded fields and the first validation failure of every metric request."""
    return requests.validate_requests(read_table(spark, source_dir, "metric_requests"))


def request_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming requests per metric, grouping, channel and validation outcome."""
    return requests.request_mix(read_table(spark, source_dir, "metric_requests"))


def answer_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-format answers for every valid metric request in the requests table."""
    m = load_model(spark, source_dir)
    return requests.answer_requests(read_table(spark, source_dir, "metric_requests"), m.dim, m.orders, m.events)


def request_grid_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 60 vocabulary combinations validated, the 40 legal ones answered."""
    m = load_model(spark, source_dir)
    return requests.request_grid_answers(m.dim, m.orders, m.events)


def classify_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each analyst question classified into a request and validated."""
    return intents.classify_questions(read_table(spark, source_dir, "questions"))


def intent_classifier_eval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the question classifier against analyst labels."""
    return intents.intent_classifier_eval(read_table(spark, source_dir, "questions"))


def train_intent_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests predicted for unlabelled questions by a model trained on labelled ones."""
    return intents.predict_unlabelled(read_table(spark, source_dir, "questions"))


def answer_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every question, validate the reply and attach the answer cells of valid ones."""
    m = load_model(spark, source_dir)
    classified = intents.classify_questions(read_table(spark, source_dir, "questions"))
    cells = requests.answer_cells(m.dim, m.orders, m.events)
    # Cells exist only for legal requests, so rejected replies keep one row with no answer.
    return checked_join(classified, cells, ["metric", "group_by", "channel"], "left").select(
        "question_id", "reply", "metric", "group_by", "channel", "error", "group_value", "measure", "value"
    )


def ask(spark: SparkSession, source_dir: str, question: str, classifier: intents.Classifier | None = None) -> tuple[metrics.MetricRequest, DataFrame]:
    """The request that a question stands for and its answer; ``ValueError`` if no approved metric answers it."""
    asked = spark.createDataFrame([(1, question)], "question_id long, question string")
    found = intents.classify_questions(asked, classifier).first()
    if found["error"]:
        raise ValueError(f"No approved metric answers this question ({found['error']})")
    request, m = metrics.MetricRequest(found["metric"], found["group_by"], found["channel"]), load_model(spark, source_dir)
    return request, metrics.answer_request(request, m.dim, m.orders, m.events)


# Journeys through time.

def lifecycle_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers reaching signup, activation, purchase and repeat purchase, per channel and signup month."""
    m = load_model(spark, source_dir)
    return journeys.lifecycle_funnel(m.dim, m.orders, m.events)


def last_click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and revenue per channel of the last click within 30 days before the order."""
    m = load_model(spark, source_dir)
    return journeys.last_click_attribution(m.orders, m.events)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue as known at the month's close against what is known now."""
    return journeys.revenue_restatement(load_model(spark, source_dir).orders)


def expected_final_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """What recent months' revenue will be once late orders and refunds are in, judged by how earlier months developed."""
    return journeys.expected_final_revenue(load_model(spark, source_dir).orders)


def time_to_activation(spark: SparkSession, source_dir: str, last_day: date = journeys.LAST_OBSERVED_DAY) -> DataFrame:
    """Share of each channel's customers activated within any number of days, fair to those who still may."""
    m = load_model(spark, source_dir)
    return journeys.time_to_activation(m.dim, m.events, last_day)


def lifetime_value(
    spark: SparkSession, source_dir: str, target: str | None = None, last_day: date = journeys.LAST_OBSERVED_DAY
) -> DataFrame:
    """What a customer of each channel has brought by each month since signup.

    Stores customers and current orders by customer under ``target``, where other
    reports can join them without a shuffle.
    """
    m = load_model(spark, source_dir)
    root = target or new_work_dir(spark, "by-customer")
    order_state = new_work_dir(spark, "current-orders")
    models.latest_order_versions(m.orders).write.parquet(order_state)
    store = customer_store.store_by_customer(spark, root, m.dim, {"orders": spark.read.parquet(order_state)})
    customers = journeys.observed_customers(store.customers, last_day)
    return journeys.lifetime_value(customers, store.with_customers("orders", customers))


def path_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue shared among all channels on the way to a purchase, by how much rarer purchases would be without each."""
    m = load_model(spark, source_dir)
    return attribution.path_attribution(m.orders, m.events)


def unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which signups, activations, orders or revenue were unusually high or low for that weekday."""
    return monitoring.unusual_days(daily_growth(spark, source_dir))


def load_drift(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Each month's loads compared with those before; ``target`` keeps a summary of every load.

    Loads that have a summary there are not read again.
    """
    m, folder = load_model(spark, source_dir), target or new_work_dir(spark, "load-summaries")
    return monitoring.load_drift(drift_plan.summarise_new_loads(spark, {"raw_orders": m.orders, "raw_marketing_events": m.events}, folder))


def repurchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of another order within 90 days for every past buyer, with what happened."""
    m = load_model(spark, source_dir)
    return repurchase.repurchase_scores(m.dim, m.orders)


# Incremental processing and state.

def incremental_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders dated after the default watermark (2025-06-30)."""
    return incremental.incremental_filter(load_model(spark, source_dir).orders, "order_date", incremental.DEFAULT_WATERMARK)


def late_rows_behind_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that landed after the last successful load but are dated on or before its boundary."""
    m = load_model(spark, source_dir)
    return incremental.late_rows_behind_boundary(
        {"orders": m.orders, "marketing_events": m.events}, read_table(spark, source_dir, "load_runs")
    )


def replayed_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What monthly incremental order loads would have loaded, run by run."""
    return incremental.replayed_increments(load_model(spark, source_dir).orders)


def current_order_state(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge all staged orders into the current-state table at ``target`` and return it."""
    table_dir = target or new_work_dir(spark, "order-state")
    order_state_plan.upsert_orders(spark, table_dir, load_model(spark, source_dir).orders)
    return order_state_plan.read_order_state(spark, table_dir)


def incremental_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load each dataset past its last successful boundary, in the given run log or in the one at ``target``."""
    m = load_model(spark, source_dir)
    staged = {"customers": m.customers, "orders": m.orders, "marketing_events": m.events}
    return load_plan.run_incremental_load(
        spark, staged, target or new_work_dir(spark, "incremental-load"), read_table(spark, source_dir, "load_runs")
    )


def batch_build(spark: SparkSession, source_dir: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the six tables under ``target`` if every check passes; returns the gate's rows."""
    out = target or new_work_dir(spark, "batch-build")
    return build_plan.run_batch_build(spark, read_sources(spark, source_dir), out, fmt).gate


def quarantine_build(spark: SparkSession, source_dir: str, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the six tables under ``target`` from the good records and set the others aside; returns each table's totals."""
    out = target or new_work_dir(spark, "quarantine-build")
    return quarantine_plan.quarantine_build(spark, read_sources(spark, source_dir), out, fmt)


def erase_customers(
    spark: SparkSession, source_dir: str, target: str | None = None, customer_ids: Iterable[str] = erasure.TEST_ACCOUNTS
) -> DataFrame:
    """Erase customers from the tables built under ``target`` and show what that changes.

    Without tables there, they are first built from all records, whatever their quality.
    """
    root = target or new_work_dir(spark, "erase-customers")
    if published(spark, root) is None:
        build_plan.write_model(load_model(spark, source_dir), root)
    return erasure.erase_customers(spark, root, customer_ids)


def refresh_daily_growth(
    spark: SparkSession, source_dir: str, target: str | None = None, cutoff: datetime = growth_refresh.DEFAULT_CUTOFF
) -> DataFrame:
    """Take the rows landed since ``cutoff`` into the daily mart at ``target``; returns the days that changed.

    Without a mart there, one is first stored as it was at the cutoff.
    """
    m, table_dir = load_model(spark, source_dir), target or new_work_dir(spark, "daily-growth")
    if latest_version(spark, table_dir) is None:
        growth_refresh.store_daily_growth(table_dir, m.dim, m.orders, m.events, cutoff)
    return growth_refresh.refresh_daily_growth(spark, table_dir, m.dim, m.orders, m.events, cutoff)


# Streams.  Each keeps its table and its progress under ``target``, so that the
# next call with the same target goes on where the last one stopped.

def _stream_paths(spark: SparkSession, purpose: str, target: str | None) -> tuple[str, str]:
    base = target or new_work_dir(spark, purpose)
    return f"{base}/table", f"{base}/checkpoint"


def _files_of(spark: SparkSession, source_dir: str, table: str) -> str:
    return table_path(source_dir, table, stored_format(spark, source_dir, table))


def stream_ingest_orders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ingest raw orders as a file stream into a staged table; returns the table."""
    table, checkpoint = _stream_paths(spark, "stream-ingest-orders", target)
    streams.ingest_orders_stream(spark, _files_of(spark, source_dir, "raw_orders"), table, checkpoint)
    return spark.read.parquet(table)


def stream_ingest_marketing_events(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ingest raw events as a file stream into a staged table; returns the table."""
    table, checkpoint = _stream_paths(spark, "stream-ingest-events", target)
    streams.ingest_events_stream(spark, _files_of(spark, source_dir, "raw_marketing_events"), table, checkpoint)
    return spark.read.parquet(table)


def _stream_aggregate(spark, source_dir, target, table, schema, stage, aggregate, purpose) -> DataFrame:
    result, checkpoint = _stream_paths(spark, purpose, target)
    stream = streams.read_raw_stream(spark, _files_of(spark, source_dir, table), schema)
    streams.publish_aggregate(aggregate(stage(stream)), result, checkpoint)
    return read_latest(spark, result)


def stream_daily_revenue(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Streaming completed orders and revenue per day; returns the published result."""
    return _stream_aggregate(
        spark, source_dir, target, "raw_orders", streams.RAW_ORDERS_SCHEMA, staging.stage_orders,
        streams.daily_revenue_stream, "stream-daily-revenue",
    )


def stream_daily_activations(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Streaming activated customers and activation events per day; returns the result."""
    return _stream_aggregate(
        spark, source_dir, target, "raw_marketing_events", streams.RAW_EVENTS_SCHEMA, staging.stage_marketing_events,
        streams.daily_activations_stream, "stream-daily-activations",
    )


def stream_events_by_type(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Streaming event rows and distinct customers per type; returns the result."""
    return _stream_aggregate(
        spark, source_dir, target, "raw_marketing_events", streams.RAW_EVENTS_SCHEMA, staging.stage_marketing_events,
        streams.events_by_type_stream, "stream-events-by-type",
    )


def stream_build(spark: SparkSession, source_dir: str, target: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Keep the three growth marts current while exports arrive; returns their cells: mart, group_value, measure, value."""
    root = target or new_work_dir(spark, "stream-build")
    growth.keep_growth_marts(spark, {name: _files_of(spark, source_dir, table) for name, table in RAW_TABLES.items()}, root, files_at_once)
    return growth.mart_cells(spark, root)


# Exchange formats.

def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw tables as headed CSV and check that reading them back loses nothing."""
    from lifecycle_marts.plans import csv_exchange

    folder = new_work_dir(spark, "csv-round-trip")
    return csv_exchange.csv_round_trip(spark, read_sources(spark, source_dir), folder)

"""Store marts with a fingerprint of the raw table versions they were built from.

Incremental updates only apply changes, so the mart must already be correct. A mart whose
fingerprint does not match the current raw tables, for example after a reload, needs a full rebuild.
"""

import hashlib

from pyspark.sql import DataFrame

from martwright.models.orders import prepare_fact_for_write
from martwright.models.star import StarSchema, published_name
from martwright.settings import Settings
from martwright.sources.raw import raw_name
from martwright.storage.buckets import bucketed_layout
from martwright.storage.tables import Layout
from martwright.storage.warehouse import Snapshot, Transaction

DIM_CUSTOMER = published_name("dim_customer")
FCT_ORDERS = published_name("fct_orders")
AGG_REVENUE_DAILY = published_name("agg_revenue_daily")
AGG_CUSTOMER_LIFETIME = published_name("agg_customer_lifetime")

# State tables for incremental updates: the lookup that assigns customer keys to orders, the integer
# aggregates behind daily revenue, and the revenue per bucket of the fact table.
EMAIL_LOOKUP = "state.crm_address_book"
DAILY_AGG_STATE = "state.daily_tallies"
FACT_TOTALS = "state.fact_totals"

# Keys in the warehouse's progress metadata: the as-of date for stored recency, and the version of
# the raw tier log that a resumed build cleaned.
LIFETIME_DAY = "lifetime-day"
CLEANED_TIER_LOG = "cleaned-tier-log"

MART_SOURCES = ("raw_customers", "raw_tier_history", "raw_orders")


def store_model(transaction: Transaction, star: StarSchema, model: str) -> DataFrame:
    """Rebuild a model's table from the warehouse's raw tables, for downstream models to read."""
    df = (
        prepare_fact_for_write(star.fct_orders)
        if model == "fct_orders"
        else getattr(star, model)
    )
    stored_df = store_rows(transaction, model, df)
    star.use_stored(model, stored_df)
    mark_up_to_date(transaction, published_name(model))
    if published_name(model) == AGG_CUSTOMER_LIFETIME:
        transaction.progress[LIFETIME_DAY] = star.settings.today.toordinal()
    return stored_df


def store_rows(transaction: Transaction, model: str, df: DataFrame) -> DataFrame:
    """Replace a model's table with arbitrary rows, and mark it stale for incremental updates."""
    name = published_name(model)
    for stale_table in (
        (name, DAILY_AGG_STATE) if name in (DIM_CUSTOMER, FCT_ORDERS) else (name,)
    ):
        transaction.progress[f"basis-{stale_table}"] = 0
    has_incremental_source = any(
        transaction.layout(raw_name(table)).key for table in MART_SOURCES
    )
    layout = (
        get_incremental_layout(transaction, name) if has_incremental_source else None
    )
    return transaction.replace(name, df, layout)


def get_incremental_layout(snapshot: Snapshot, name: str) -> Layout:
    """Return the storage layout that a table needs for incremental merges.

    Tables are bucketed by email because each change affects only a few email addresses. The fact
    table is sorted by date within each bucket to enable data skipping.
    """
    email_layout = bucketed_layout(snapshot.spark, "email", ("crm_id", "email"))
    return {
        EMAIL_LOOKUP: email_layout,
        DIM_CUSTOMER: email_layout,
        FCT_ORDERS: bucketed_layout(
            snapshot.spark, "customer_email", ("order_id",), "date_key"
        ),
        AGG_CUSTOMER_LIFETIME: Layout(key=("customer_key",)),
    }.get(name, Layout())


def mark_up_to_date(transaction: Transaction, *names: str) -> None:
    """Record that the given tables are up to date with the current raw tables."""
    transaction.progress |= {
        f"basis-{name}": _source_fingerprint(transaction) for name in names
    }


def is_current(snapshot: Snapshot, name: str) -> bool:
    """Return whether a table is up to date with the raw tables and ready for incremental merges."""
    supports_merge = (
        snapshot.layout(name).key or not get_incremental_layout(snapshot, name).key
    )
    return bool(supports_merge) and snapshot.progress.get(
        f"basis-{name}"
    ) == _source_fingerprint(snapshot)


def _source_fingerprint(snapshot: Snapshot) -> int:
    versions = [snapshot.version(raw_name(table)) for table in MART_SOURCES]
    hash_input = f"{versions} {Settings.of(snapshot.spark).calendar}"
    return int.from_bytes(hashlib.sha256(hash_input.encode()).digest()[:6])

"""Streaming ingestion of orders into the order fact table."""

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_in_parallel
from martwright.models import customers, staging
from martwright.models.orders import FACT_COLUMNS, build_wide_fact
from martwright.models.star import open_star
from martwright.operators.broadcasts import sparing_broadcasts
from martwright.operators.frames import union_all
from martwright.registry import job
from martwright.settings import Settings
from martwright.sources.feeds import open_feed
from martwright.sources.parquet import source_path
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.buckets import Wanted, bucketed_layout
from martwright.storage.scratch import workspace
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.streaming.runner import run_stream

FCT_ORDERS = "live.fct_orders"
DIM_CUSTOMER = "live.dim_customer"

_EMAIL_LOOKUP = "state.address_book"
_BUYER_COLUMNS = ("is_guest", "tier", "region")


def append_orders(transaction: Transaction, staged: DataFrame) -> None:
    """Append orders to the fact table and add first-time guests to the customer dimension."""
    buyer_emails = Wanted.of(staged, "customer_email")
    facts = _with_dimension_keys(
        staged, buyer_emails.rows_in(transaction, _EMAIL_LOOKUP, "email")
    )
    layout = bucketed_layout(
        transaction.spark, "customer_email", ("order_id",), "date_key"
    )
    transaction.declare(FCT_ORDERS, facts.schema, layout)
    guest_orders = transaction.append(FCT_ORDERS, facts).filter("is_guest")

    known_guests = buyer_emails.rows_in(transaction, DIM_CUSTOMER, "email").filter(
        "is_guest"
    )
    new_guests = customers.find_guest_emails(guest_orders, known_guests)
    transaction.merge(
        DIM_CUSTOMER,
        customers.build_customer_dimension(known_guests.limit(0), new_guests),
    )


def refresh_customer_dimension(warehouse: Warehouse, source_dir: str) -> None:
    """Refresh the customer dimension if the CRM or tier history files changed since the last run.

    Dimension keys are recomputed for existing orders with an affected email address.
    """
    spark = warehouse.spark
    fingerprints = {
        f"live-{table}": int(source_path(spark, source_dir, table).fingerprint(), 16)
        for table in ("raw_customers", "raw_tier_history")
    }
    if fingerprints.items() <= warehouse.progress.items():
        return
    layout = bucketed_layout(spark, "email", ("email",))
    with (
        sparing_broadcasts(spark),
        workspace(spark) as materialize,
        warehouse.transaction() as transaction,
    ):
        transaction.progress |= fingerprints
        lookup = transaction.replace(
            _EMAIL_LOOKUP, open_star(spark, source_dir).address_book, layout
        )
        if not warehouse.has(FCT_ORDERS):
            transaction.replace(
                DIM_CUSTOMER, customers.select_member_versions(lookup), layout
            )
            return

        combined_lookup = union_all([lookup, warehouse.read(_EMAIL_LOOKUP)])
        changed_rows = (
            combined_lookup.groupBy(*lookup.columns).count().filter("count = 1")
        )
        changed_emails = materialize(changed_rows.select("email").distinct())
        email_filter = Wanted.of(changed_emails, "email")
        lookup_rows = materialize(
            email_filter.rows_in(transaction, _EMAIL_LOOKUP, "email")
        )
        existing_facts = email_filter.rows_in(warehouse, FCT_ORDERS, "customer_email")
        orders = materialize(
            existing_facts.select(*RAW_SCHEMAS["raw_orders"].names).distinct()
        )
        guests = customers.find_guest_emails(orders, lookup_rows)
        versions = customers.build_customer_dimension(
            customers.select_member_versions(lookup_rows), guests
        )
        transaction.merge(FCT_ORDERS, _with_dimension_keys(orders, lookup_rows))
        transaction.merge(DIM_CUSTOMER, versions, delete=changed_emails)


@job
def stream_fct_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream orders into the fact table, keyed to the customer version valid on the order date.

    Changes to the CRM and tier history are loaded each time the job starts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_orders, _ = run_in_parallel(
        spark,
        lambda: open_feed(warehouse, source_dir, "raw_orders"),
        lambda: refresh_customer_dimension(warehouse, source_dir),
    )
    run_stream(warehouse, "fct_orders", staging.ORDERS.apply(raw_orders), append_orders)
    return warehouse.read(FCT_ORDERS).select(
        "order_id", "customer_key", "date_key", *_BUYER_COLUMNS, "net_amount", "status"
    )


def _with_dimension_keys(orders: DataFrame, email_lookup: DataFrame) -> DataFrame:
    calendar = Settings.of(email_lookup.sparkSession).calendar
    return build_wide_fact(orders, email_lookup, calendar).select(
        *FACT_COLUMNS, *_BUYER_COLUMNS
    )

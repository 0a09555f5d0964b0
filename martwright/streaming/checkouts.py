"""Streaming reconciliation of checkouts and orders, to detect mismatches between the two systems."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.times import shift, time_bucket
from martwright.models import staging
from martwright.registry import job
from martwright.sources.feeds import multiplex_streams, open_feed, demultiplex_batch
from martwright.storage.scratch import Materializer, workspace
from martwright.storage.tables import Layout
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.streaming.history import HistoryTable, Hours
from martwright.streaming.runner import run_stream
from martwright.web.events import is_purchase

MATCHES = "live.checkout_orders"

# Allowed range of an order's timestamp relative to its checkout event.
MIN_ORDER_DELAY = timedelta(minutes=-2)
MAX_ORDER_DELAY = timedelta(minutes=10)

_CHECKOUTS = HistoryTable("state.match_checkouts")
_ORDERS = HistoryTable(
    "state.match_orders", ("order_id",), "order_timestamp", "order_date"
)


def match_checkouts(checkouts: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Join checkouts to orders with the same customer email within the allowed time range.

    Time buckets are part of the join key, so a high-volume account is spread over many tasks and
    each checkout is compared with only a few minutes of orders.
    """
    bucket_width = MAX_ORDER_DELAY - MIN_ORDER_DELAY
    candidate_buckets = F.sequence(
        time_bucket(shift("order_timestamp", -MAX_ORDER_DELAY), bucket_width),
        time_bucket(shift("order_timestamp", -MIN_ORDER_DELAY), bucket_width),
    )
    candidates = orders.withColumnRenamed("customer_email", "buyer").withColumn(
        "bucket", F.explode(candidate_buckets)
    )
    join_condition = [
        F.col("customer_email") == F.col("buyer"),
        time_bucket("event_timestamp", bucket_width) == F.col("bucket"),
        F.col("order_timestamp") >= shift("event_timestamp", MIN_ORDER_DELAY),
        F.col("order_timestamp") <= shift("event_timestamp", MAX_ORDER_DELAY),
    ]
    return checkouts.join(candidates, join_condition, how).select(
        "event_id",
        "customer_email",
        "event_timestamp",
        "order_id",
        "order_timestamp",
        "net_amount",
    )


def update_matches(
    transaction: Transaction,
    checkouts: DataFrame,
    orders: DataFrame,
    materialize: Materializer,
) -> None:
    """Match new checkouts with all orders, and new orders with previously stored checkouts.

    A backlog writes a file per date partition, so only the files of earlier batches are listed.
    """
    timestamps = checkouts.select("event_timestamp").union(
        orders.select("order_timestamp")
    )
    hours = Hours.of(timestamps, "event_timestamp")
    lookup_hours = hours.widened(1, 1)

    (existing_checkouts, new_checkouts), (existing_orders, new_orders) = (
        run_in_parallel(
            transaction.spark,
            lambda: _CHECKOUTS.add_among(
                transaction, checkouts, hours, lookup_hours, materialize
            ),
            lambda: _ORDERS.add_among(
                transaction, orders, hours, lookup_hours, materialize
            ),
        )
    )
    late_matches = match_checkouts(existing_checkouts, new_orders, "inner")
    matches = match_checkouts(
        new_checkouts, existing_orders.unionByName(new_orders), "left"
    )
    transaction.declare(MATCHES, matches.schema, Layout(key=("event_id", "order_id")))
    transaction.merge(
        MATCHES,
        matches.unionByName(late_matches),
        delete=late_matches.withColumn(
            "order_id", F.lit(None).cast("string")
        ).distinct(),
    )


@job
def stream_checkout_order_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each completed checkout to its orders, retaining unmatched checkouts."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_events, raw_orders = run_in_parallel(
        spark,
        partial(open_feed, warehouse, source_dir, "raw_web_events"),
        partial(open_feed, warehouse, source_dir, "raw_orders"),
    )
    checkouts = (
        staging.WEB_EVENTS.apply(raw_events)
        .filter(is_purchase() & F.col("event_timestamp").isNotNull())
        .select("event_id", "customer_email", "event_timestamp")
    )
    orders = (
        staging.ORDERS.apply(raw_orders)
        .dropna(subset=["customer_email", "order_timestamp"])
        .select("order_id", "customer_email", "order_timestamp", "net_amount")
    )
    multiplexed_stream = multiplex_streams({"checkouts": checkouts, "orders": orders})
    run_stream(warehouse, "checkout_orders", multiplexed_stream, _apply_batch)
    return warehouse.read(MATCHES)


def _apply_batch(transaction: Transaction, batch: DataFrame) -> None:
    # Checkouts are a small fraction of the clickstream, so materialize the batch to scan it only once.
    with workspace(transaction.spark) as materialize:
        batch = materialize(batch)
        update_matches(
            transaction,
            demultiplex_batch(batch, "checkouts"),
            demultiplex_batch(batch, "orders"),
            materialize,
        )

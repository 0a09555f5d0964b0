"""A live browser-to-customer lookup table for identity resolution of incoming anonymous events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models import staging
from martwright.registry import job
from martwright.sources.feeds import open_feed
from martwright.storage.buckets import Wanted, bucketed_layout
from martwright.storage.scratch import workspace
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.streaming.runner import run_stream
from martwright.web.events import login, tracked_events

IDENTITY_MAP = "live.identity_map"


def browser_identities(staged: DataFrame) -> DataFrame:
    """Aggregate events to each browser's first and last event time and login."""
    seen_at = F.col("event_timestamp")
    return _merge_identities(
        tracked_events(staged, "customer_email")
        .withColumns({"first_seen_at": seen_at, "last_seen_at": seen_at})
        .withColumns({"first_login": login(), "last_login": login()})
    )


def update_identities(transaction: Transaction, staged: DataFrame) -> None:
    """Upsert a batch's browser identities into the identity map.

    Min and max are order-independent and idempotent, so no watermark or deduplication is needed,
    and the lookup table is the only state.
    """
    with workspace(transaction.spark) as materialize:
        batch_identities = materialize(browser_identities(staged))
        layout = bucketed_layout(transaction.spark, "anonymous_id", ("anonymous_id",))
        transaction.declare(IDENTITY_MAP, batch_identities.schema, layout)
        browser_keys = Wanted.of(batch_identities, "anonymous_id")
        existing_identities = browser_keys.rows_in(
            transaction, IDENTITY_MAP, "anonymous_id", unique=True
        )
        transaction.merge(
            IDENTITY_MAP,
            _merge_identities(batch_identities.unionByName(existing_identities)),
        )


@job
def stream_identity_map(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each browser's first and last event time and logged-in customer."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = staging.WEB_EVENTS.apply(
        open_feed(warehouse, source_dir, "raw_web_events")
    )
    run_stream(warehouse, "identity_map", events, update_identities)
    return warehouse.read(IDENTITY_MAP).drop("first_login", "last_login")


def _merge_identities(identities: DataFrame) -> DataFrame:
    first_login = F.min("first_login")
    last_login = F.max("last_login")
    return identities.groupBy("anonymous_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        first_login["event_timestamp"].alias("identified_at"),
        first_login["customer_email"].alias("first_email"),
        last_login["customer_email"].alias("latest_email"),
        first_login.alias("first_login"),
        last_login.alias("last_login"),
    )

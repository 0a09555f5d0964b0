"""Streaming detection of abandoned carts, in time to send a reminder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.times import HOUR, shift, time_bucket
from martwright.models import staging
from martwright.models.domains import ADD_TO_CART
from martwright.operators.frames import union_all
from martwright.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    compute_window_measures,
)
from martwright.operators.skew import look_up
from martwright.registry import job
from martwright.sources.feeds import open_feed
from martwright.storage.buckets import Wanted, bucketed_layout
from martwright.storage.scratch import Materializer, workspace
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.streaming.history import HistoryTable, Hours
from martwright.streaming.runner import run_stream
from martwright.web.events import EVENT_ORDER, is_purchase, login, tracked_events

ABANDONED_CARTS = "live.abandoned_carts"
ABANDONMENT_TIMEOUT = timedelta(minutes=60)

CART_EVENTS = HistoryTable("state.cart_events")
_DAILY_LOGINS = "state.cart_daily_logins"


def cart_events(staged: DataFrame) -> DataFrame:
    """Return the add-to-cart, purchase and login events that can affect an abandonment flag."""
    return tracked_events(
        staged,
        "customer_email",
        F.col("event_type").eqNullSafe(ADD_TO_CART).alias("is_cart"),
        is_purchase().alias("is_purchase"),
    ).filter("is_cart OR is_purchase OR customer_email IS NOT NULL")


def update_flags(transaction: Transaction, events: DataFrame) -> None:
    """Store new :func:`cart_events`, upsert abandoned carts and delete those that were resumed.

    A resumed cart cannot become abandoned again, so it is never re-evaluated. Stored events are read
    only from the date partitions around the new ones. For all other days, each browser's last login
    is sufficient and comes from a much smaller table.
    """
    spark = transaction.spark
    hours = Hours.of(events, "event_timestamp")
    with workspace(spark) as materialize:
        new_events = materialize(CART_EVENTS.add(transaction, events, hours))
        daily_logins = (
            new_events.filter(F.col("customer_email").isNotNull())
            .groupBy("anonymous_id", "event_date")
            .agg(F.max(login()).alias("login"))
        )
        transaction.declare(
            _DAILY_LOGINS,
            daily_logins.schema,
            bucketed_layout(spark, "anonymous_id", ()),
        )
        carts_layout = bucketed_layout(
            spark, "anonymous_id", ("event_id",), "carted_at"
        )
        template_df = _to_abandoned_cart_rows(new_events.withColumn("login", login()))
        transaction.declare(ABANDONED_CARTS, template_df.schema, carts_layout)

        carts = materialize(
            _detect_abandonment(
                materialize(
                    _load_cart_histories(transaction, new_events, hours, materialize)
                )
            )
        )
        upserts = _to_abandoned_cart_rows(
            carts.filter("abandoned AND (is_new OR readdressed)")
        )
        deletes = carts.filter("NOT abandoned AND NOT is_new")
        run_in_parallel(
            spark,
            lambda: transaction.merge(ABANDONED_CARTS, upserts, delete=deletes),
            lambda: transaction.append(_DAILY_LOGINS, daily_logins),
        )


@job
def stream_abandoned_carts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag carts with no further addition or purchase within an hour, with the email to remind."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = staging.WEB_EVENTS.apply(
        open_feed(warehouse, source_dir, "raw_web_events")
    )
    run_stream(warehouse, "abandoned_carts", cart_events(events), update_flags)
    return warehouse.read(ABANDONED_CARTS).drop("login")


def _load_cart_histories(
    transaction: Transaction,
    new_events: DataFrame,
    hours: Hours,
    materialize: Materializer,
) -> DataFrame:
    """Return the carts to evaluate, marked by a non-null ``is_new``, and their related events."""
    lookback_start = shift(F.min("event_timestamp"), -ABANDONMENT_TIMEOUT).alias(
        "since"
    )
    affected_browsers = materialize(
        new_events.groupBy("anonymous_id").agg(lookback_start)
    )
    browser_keys = Wanted.of(affected_browsers, "anonymous_id")

    flagged_carts = browser_keys.rows_in(transaction, ABANDONED_CARTS, "anonymous_id")
    flagged_carts = look_up(
        flagged_carts, affected_browsers, "anonymous_id", F.hash("event_id")
    ).filter("carted_at >= since")
    timeout_hours = -(-ABANDONMENT_TIMEOUT // HOUR)
    nearby_events = transaction.read(
        CART_EVENTS.table, hours.widened(timeout_hours, timeout_hours).days()
    )
    logins = browser_keys.rows_in(transaction, _DAILY_LOGINS, "anonymous_id")
    history_dfs = [
        new_events.filter("is_cart").withColumn("is_new", F.lit(True)),
        flagged_carts.withColumns(
            {"event_timestamp": F.col("carted_at"), "is_new": F.lit(False)}
        ),
        browser_keys.narrow(nearby_events, "anonymous_id").withColumn("login", login()),
        logins.select("anonymous_id", "login", "login.*"),
    ]
    cart_activity_at = F.when(
        F.col("is_cart") | F.col("is_purchase"), F.col("event_timestamp")
    )
    return (
        union_all(history_dfs)
        .groupBy("anonymous_id", *EVENT_ORDER)
        .agg(
            F.max("is_new").alias("is_new"),
            F.max("login").alias("login"),
            F.max(cart_activity_at).alias("carries_on_at"),
        )
    )


def _detect_abandonment(histories: DataFrame) -> DataFrame:
    """Return each cart's abandonment status and the latest login as of the cart event."""
    own_login = F.when(F.col("login.event_id") == F.col("event_id"), F.col("login"))
    windowed_df = compute_window_measures(
        histories.withColumn("own_login", own_login),
        key="anonymous_id",
        order=EVENT_ORDER,
        slice_by=time_bucket("event_timestamp", HOUR),
        measures={
            "carried_on_at": NextNonNull("carries_on_at"),
            "earlier": PreviousNonNull("own_login"),
        },
    )
    exceeds_timeout = F.col("carried_on_at") > shift(
        "event_timestamp", ABANDONMENT_TIMEOUT
    )
    latest_login = F.greatest("login", "earlier")
    return windowed_df.filter("is_new IS NOT NULL").select(
        *("anonymous_id", *EVENT_ORDER, "is_new"),
        F.coalesce(exceeds_timeout, F.lit(True)).alias("abandoned"),
        (~latest_login.eqNullSafe(F.col("login"))).alias("readdressed"),
        latest_login.alias("login"),
    )


def _to_abandoned_cart_rows(carts: DataFrame) -> DataFrame:
    carted_at = F.col("event_timestamp").alias("carted_at")
    return carts.select(
        "event_id", "anonymous_id", carted_at, "login.customer_email", "login"
    )

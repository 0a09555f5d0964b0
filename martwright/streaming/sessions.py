"""Streaming sessionization: upsert all sessions, or append closed sessions with bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.times import HOUR, shift, utc_date
from martwright.models import staging
from martwright.operators.frames import empty_frame, union_all
from martwright.registry import job
from martwright.sources.feeds import LandingZone, file_stream, open_feed
from martwright.sources.parquet import read_source, source_path
from martwright.sources.schemas import SCHEMAS
from martwright.storage.scratch import Materializer, workspace
from martwright.storage.tables import NULL_PARTITION, Layout
from martwright.storage.warehouse import Snapshot, Transaction, Warehouse
from martwright.streaming.clocks import mark_events_released, timely_events
from martwright.streaming.history import HistoryTable, Hours
from martwright.streaming.runner import run_stream
from martwright.web.events import (
    BROWSER_SESSIONIZER,
    SESSION_GAP,
    SESSION_KEY,
    is_purchase,
    login,
    tracked_events,
)

SESSIONS = "live.web_sessions"
CLOSED_SESSIONS = "live.closed_sessions"

_EVENTS = HistoryTable("state.session_events")

# Sessions are partitioned by start date, so a bounded lookback finds them from any day they span.
# The few that are longer than this go in the null partition, which every batch reads.
_LONG_SESSION_THRESHOLD = timedelta(hours=12)
_SESSIONS_LAYOUT = Layout(
    key=SESSION_KEY, partition_by="day", order_by=("session_start",)
)

_DELIVERIES = "web_event_deliveries"

# Merge events into sessions within each partition before the shuffle, so that a hot key (such as
# a browser ID shared by a third of all visitors) reaches the state store as only a few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def session_events(raw_events: DataFrame) -> DataFrame:
    """Stage raw events and return the tracked ones with the columns needed for sessionization."""
    staged = staging.WEB_EVENTS.apply(raw_events)
    return tracked_events(staged, "customer_email", is_purchase().alias("is_purchase"))


def update_sessions(transaction: Transaction, events: DataFrame) -> None:
    """Deduplicate a batch of :func:`session_events` and merge it into the sessions table.

    New events can extend, fall within or bridge existing sessions. Each existing session is merged
    as a single row, so its events are never reread. Only event IDs and timestamps are stored, to
    detect redeliveries.
    """
    hours = Hours.of(events, "event_timestamp")
    _EVENTS.declare(transaction, events.select(*_EVENTS.id, _EVENTS.time))
    with workspace(transaction.spark) as materialize:
        new_events = materialize(_EVENTS.unseen(transaction, events, hours))
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(_EVENTS.table, new_events),
            lambda: _extend_sessions(transaction, new_events, hours, materialize),
        )


def closed_sessions(events: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Sessionize a :func:`session_events` stream, emitting sessions the watermark has passed."""
    window = F.session_window(
        "event_timestamp", f"{SESSION_GAP.total_seconds():.0f} seconds"
    )
    return (
        events.withWatermark(
            "event_timestamp", f"{watermark_delay.total_seconds():.0f} seconds"
        )
        # Unlike ``dropDuplicates``, an aggregation deduplicates each partition before the shuffle.
        .groupBy(*events.columns)
        .count()
        .groupBy("anonymous_id", window)
        .agg(F.max("event_timestamp").alias("session_end"), *_session_aggregates())
        .select(
            "anonymous_id",
            F.col("session_window.start").alias("session_start"),
            "session_end",
            "event_count",
            "converted",
            "last_login.customer_email",
        )
    )


@job
def stream_web_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain all sessions, including open ones, and update them however late an event arrives."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = session_events(open_feed(warehouse, source_dir, "raw_web_events"))
    run_stream(warehouse, "web_sessions", events, update_sessions)
    return warehouse.read(SESSIONS).drop("last_login", "day")


@job
def stream_closed_sessions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    late_hours: float = 72,
) -> DataFrame:
    """Append each session once, after it closes, so that streaming state stays bounded.

    Events more than ``late_hours`` behind the latest event may be dropped. A first stream filters
    out these events and those with clock skew, and a second stream sessionizes the rest. Sessions
    that are still open when the input ends remain in the checkpoint for the next run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    watermark_delay = timedelta(hours=late_hours)
    events = session_events(open_feed(warehouse, source_dir, "raw_web_events"))
    landing_zone = LandingZone(warehouse, "timely_events")

    def write_on_time_events(transaction: Transaction, batch: DataFrame) -> None:
        delivery_id = transaction.progress.get("screened-batches", 0)
        with workspace(spark) as materialize:
            on_time = timely_events(
                transaction,
                batch,
                _read_deliveries(spark, source_dir),
                watermark_delay,
                materialize,
            )
            landing_zone.deliver(
                str(delivery_id), lambda path: on_time.write.parquet(str(path))
            )
        transaction.progress["screened-batches"] = delivery_id + 1

    def append_sessions(transaction: Transaction, sessions: DataFrame) -> None:
        transaction.append(CLOSED_SESSIONS, sessions)

    def finalize_sessions() -> None:
        with warehouse.transaction() as transaction:
            mark_events_released(transaction)
        reader = file_stream(spark, in_batches=False).schema(events.schema)
        closed = closed_sessions(
            reader.parquet(str(landing_zone.folder)), watermark_delay
        )
        run_stream(
            warehouse,
            "closed_sessions",
            closed,
            append_sessions,
            _MERGE_BEFORE_SHUFFLE,
            may_watch=False,
        )

    run_stream(
        warehouse, "timely_events", events, write_on_time_events, then=finalize_sessions
    )
    return warehouse.read(CLOSED_SESSIONS)


def _read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    if source_path(spark, source_dir, _DELIVERIES).exists():
        return read_source(spark, source_dir, _DELIVERIES)
    return empty_frame(spark, SCHEMAS[_DELIVERIES])


def _extend_sessions(
    transaction: Transaction, events: DataFrame, hours: Hours, materialize: Materializer
) -> None:
    new_spans = BROWSER_SESSIONIZER.spans(events, *_session_aggregates())
    if not transaction.has(SESSIONS):
        transaction.replace(
            SESSIONS, _merge_session_spans(materialize(new_spans)), _SESSIONS_LAYOUT
        )
        return
    candidates = _find_candidate_sessions(transaction, events, hours)
    new_spans, existing = run_in_parallel(
        transaction.spark,
        lambda: materialize(new_spans),
        lambda: materialize(candidates),
    )
    existing_spans = existing.withColumnsRenamed(
        {"session_start": "first_at", "session_end": "last_at"}
    )
    transaction.merge(
        SESSIONS,
        _merge_session_spans(union_all([new_spans, existing_spans])),
        delete=existing,
    )


def _find_candidate_sessions(
    snapshot: Snapshot, events: DataFrame, hours: Hours
) -> DataFrame:
    """Return existing sessions that may be within the session gap of their browser's new events."""
    time_bounds = events.groupBy("anonymous_id").agg(
        shift(F.min("event_timestamp"), -SESSION_GAP).alias("since"),
        shift(F.max("event_timestamp"), SESSION_GAP).alias("until"),
    )
    padded_hours = hours.widened(1, 1)
    partitions = [
        *padded_hours.widened(_LONG_SESSION_THRESHOLD // HOUR, 0).days(),
        NULL_PARTITION,
    ]

    def filter_overlapping(sessions: DataFrame) -> DataFrame:
        return (
            sessions.filter(padded_hours.meet("session_start", "session_end"))
            .join(time_bounds, "anonymous_id")
            .filter("session_end >= since AND session_start <= until")
        )

    return snapshot.read(SESSIONS, partitions, filter_overlapping)


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    is_short = F.col("session_end") <= shift("session_start", _LONG_SESSION_THRESHOLD)
    return (
        BROWSER_SESSIONIZER.link(spans)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.max("converted").alias("converted"),
            F.max("last_login")["customer_email"].alias("customer_email"),
            F.max("last_login").alias("last_login"),
        )
        .withColumn("day", F.when(is_short, utc_date("session_start")))
    )


def _session_aggregates() -> list[Column]:
    return [
        F.count("*").alias("event_count"),
        F.max("is_purchase").alias("converted"),
        F.max(login()).alias("last_login"),
    ]

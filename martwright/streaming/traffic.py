"""Streaming aggregation of hourly site traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.times import utc_hour
from martwright.models import staging
from martwright.operators.frames import prevent_filter_pushdown, union_all
from martwright.registry import job
from martwright.sources.feeds import open_feed
from martwright.storage.tables import Layout
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.streaming.history import HistoryTable, Hours
from martwright.streaming.runner import run_stream
from martwright.web.events import project_events

HOURLY_TRAFFIC = "live.traffic_hourly"

_GRAIN = ("hour_start", "event_type")
_COUNT_COLUMNS = ("event_count", "identified_count", "visitor_count")

_EVENTS = HistoryTable("state.traffic_events")
_VISITORS = HistoryTable(
    "state.traffic_visitors", id=(*_GRAIN, "anonymous_id"), time="hour_start"
)


def traffic_events(staged: DataFrame) -> DataFrame:
    """Return events with a non-null timestamp, projected to the columns the counts require."""
    events = project_events(
        staged, "event_type", F.col("customer_email").isNotNull().alias("identified")
    )
    return prevent_filter_pushdown(events, "event_timestamp").filter(
        F.col("event_timestamp").isNotNull()
    )


def update_traffic(transaction: Transaction, events: DataFrame) -> None:
    """Add unseen :func:`traffic_events` and each hour's unseen visitors to the hourly counts."""
    hours = Hours.of(events, "event_timestamp")
    grain = utc_hour("event_timestamp").alias("hour_start"), "event_type"
    visitors = events.filter(F.col("anonymous_id").isNotNull()).select(
        *grain, "anonymous_id"
    )
    new_events, new_visitors = run_in_parallel(
        transaction.spark,
        lambda: _EVENTS.add(transaction, events, hours),
        lambda: _VISITORS.add(transaction, visitors, hours),
    )
    count_exprs = "1 AS event_count", "int(identified) AS identified_count"
    increments = _sum_counts(
        new_events.select(*grain, *map(F.expr, count_exprs)),
        new_visitors.selectExpr(*_GRAIN, "1 AS visitor_count"),
    )
    transaction.declare(HOURLY_TRAFFIC, increments.schema, Layout(key=_GRAIN))
    is_affected_hour = hours.meet("hour_start", "hour_start")
    existing_counts = transaction.read(
        HOURLY_TRAFFIC, narrow=lambda df: df.filter(is_affected_hour)
    )
    transaction.merge(HOURLY_TRAFFIC, _sum_counts(existing_counts, increments))


@job
def stream_traffic_hourly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain exact hourly event and visitor counts by event time, including late events."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = staging.WEB_EVENTS.apply(
        open_feed(warehouse, source_dir, "raw_web_events")
    )
    run_stream(warehouse, "traffic_hourly", traffic_events(events), update_traffic)
    return warehouse.read(HOURLY_TRAFFIC)


def _sum_counts(*counts: DataFrame) -> DataFrame:
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    return union_all(counts).groupBy(*_GRAIN).agg(*totals)

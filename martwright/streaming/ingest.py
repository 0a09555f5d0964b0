"""Streaming clickstream ingestion into warehouse tables, from CSV files or raw events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.models import staging
from martwright.registry import job
from martwright.settings import Settings
from martwright.sources import csv_files
from martwright.sources.feeds import NUM_BATCHES, LandingZone, file_stream, open_feed
from martwright.sources.parquet import read_source, source_path
from martwright.storage.buckets import Wanted, bucketed_layout
from martwright.storage.scratch import workspace
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.streaming.history import HistoryTable, Hours
from martwright.streaming.runner import run_stream

RAW_EVENTS = "live.raw_web_events"
REJECTED_LINES = "quarantine.event_lines"
UNEXPECTED_HEADERS = "audit.event_headers"
UNTIMED_EVENTS = "quarantine.web_events"
STAGED_EVENTS = HistoryTable("live.web_events")

_SOURCE = "raw_web_events"


def load_event_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Append valid CSV records to the raw events, quarantine invalid lines and audit unexpected headers."""
    with workspace(transaction.spark) as materialize:
        classified_lines = csv_files.JudgedLines.of(_SOURCE, lines, materialize)
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(RAW_EVENTS, classified_lines.accepted()),
            lambda: transaction.append(REJECTED_LINES, classified_lines.rejected()),
            lambda: transaction.append(
                UNEXPECTED_HEADERS, classified_lines.unexpected_headers()
            ),
        )


def ingest_event_files(
    warehouse: Warehouse, landing_dir: str, unpacked: bool = False
) -> DataFrame:
    """Incrementally load new CSV files under ``landing_dir`` and return all raw events.

    Set ``unpacked`` if the files were written by :func:`csv_files.unpack_exports`.
    """
    lines = csv_files.read_file_lines(file_stream(warehouse.spark), landing_dir)
    lines = csv_files.with_lineage(lines) if unpacked else lines
    run_stream(warehouse, "csv_events", lines, load_event_lines)
    return warehouse.read(RAW_EVENTS)


def ingest_events(transaction: Transaction, raw: DataFrame) -> None:
    """Stage, deduplicate and store raw events.

    Events without a valid timestamp are quarantined with their original timestamp string.
    """
    staged = staging.WEB_EVENTS.apply(raw, "event_timestamp AS timestamp_text")
    valid_events = staged.filter(F.col("event_timestamp").isNotNull()).drop(
        "timestamp_text"
    )
    invalid_events = (
        staged.filter(F.col("event_timestamp").isNull())
        .drop("event_timestamp")
        .distinct()
    )
    transaction.declare(
        UNTIMED_EVENTS,
        invalid_events.schema,
        bucketed_layout(transaction.spark, "event_id", ()),
    )

    def quarantine_invalid_events() -> None:
        already_quarantined = Wanted.of(invalid_events, "event_id").rows_in(
            transaction, UNTIMED_EVENTS, "event_id"
        )
        transaction.append(
            UNTIMED_EVENTS,
            invalid_events.join(already_quarantined, "event_id", "left_anti"),
        )

    run_in_parallel(
        transaction.spark,
        lambda: STAGED_EVENTS.add(
            transaction, valid_events, Hours.of(staged, "event_timestamp")
        ),
        quarantine_invalid_events,
    )


@job
def stream_csv_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each clickstream CSV file exactly once as it arrives in a landing directory.

    The files are unpacked from the ``csv_export_lines`` table. For a directory populated by another
    system, call :func:`ingest_event_files`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing_dir = str(_land_exports(warehouse, source_dir).folder)
    return ingest_event_files(warehouse, landing_dir, unpacked=True)


@job
def stream_web_events_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the live clickstream into a deduplicated, date-partitioned table."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_stream(
        warehouse,
        "web_events",
        open_feed(warehouse, source_dir, _SOURCE),
        ingest_events,
    )
    return warehouse.read(STAGED_EVENTS.table)


def _land_exports(warehouse: Warehouse, source_dir: str) -> LandingZone:
    """Unpack the clickstream exports in ``csv_export_lines`` into a landing zone in several batches."""
    spark = warehouse.spark
    landing_zone = LandingZone(warehouse, "event_files")
    source_fingerprint = source_path(
        spark, source_dir, "csv_export_lines"
    ).fingerprint()
    lines = read_source(spark, source_dir, "csv_export_lines")
    line_batch_id = F.pmod(
        F.xxhash64("file_name", F.shiftright("line_no", 6)), F.lit(NUM_BATCHES)
    )
    files_per_batch = Settings.of(spark).files_per_batch

    def write_batch(batch_id: int) -> None:
        batch_lines = lines.filter(line_batch_id == batch_id).repartition(
            files_per_batch
        )
        landing_zone.deliver(
            f"{source_fingerprint}-{batch_id}",
            partial(csv_files.unpack_exports, batch_lines, _SOURCE),
        )

    run_in_parallel(
        spark, *[partial(write_batch, batch_id) for batch_id in range(NUM_BATCHES)]
    )
    return landing_zone

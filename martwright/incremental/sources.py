"""Raw tables maintained from change data capture (CDC) feeds.

Changes can arrive late, out of order and more than once. Only the change with the highest
``change_id`` is applied for each key. It is logged even if it is a delete (as a tombstone), so an
older, late-arriving change can neither overwrite a row nor restore a deleted one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.models import staging
from martwright.models.customers import deduplicate_tier_history
from martwright.sources.raw import (
    has_unchecked_keys,
    quarantine_keys,
    raw_name,
    sound_rows,
)
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.buckets import Wanted, bucketed_layout
from martwright.storage.scratch import Materializer
from martwright.storage.warehouse import Snapshot, Transaction

DELETE = "delete"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class CdcSource:
    """A raw table with its CDC feed and primary key, bucketed by the first key column.

    Attributes:
        clean_snapshot: normalizes the snapshot's keys and deduplicates its rows by key.
        clean_changes: applies the same key normalization to the feed's rows.
    """

    table: str
    feed: str
    key: tuple[str, ...]
    clean_snapshot: Callable[[DataFrame], DataFrame] = _identity
    clean_changes: Callable[[DataFrame], DataFrame] = _identity

    @property
    def columns(self) -> list[str]:
        """The column names in the table's declared schema."""
        return RAW_SCHEMAS[self.table].names

    @property
    def stored_name(self) -> str:
        """The name of the table holding the current rows, each with its ``last_change_id``."""
        return raw_name(self.table)

    @property
    def log_name(self) -> str:
        """The name of the table logging the key and ``last_change_id`` of every applied change."""
        return f"state.{self.feed}"

    @property
    def load_mark(self) -> str:
        """The progress key that records which commit loaded the snapshot."""
        return f"load-{self.table}"

    def is_loaded(self, snapshot: Snapshot) -> bool:
        """Return whether the raw table is initialized for CDC. A full refresh resets this."""
        table_name = self.stored_name
        return (
            snapshot.has(table_name)
            and "last_change_id" in snapshot.read(table_name, ()).columns
        )

    def load(self, transaction: Transaction) -> None:
        """Initialize the source for CDC, using the current raw table as the initial snapshot."""
        if has_unchecked_keys(transaction, self.table):
            quarantine_keys(transaction, self.table, transaction.read(self.stored_name))
        snapshot_df = self.clean_snapshot(sound_rows(transaction, self.table))
        rows = snapshot_df.withColumn("last_change_id", F.lit(None).cast("bigint"))
        layout = bucketed_layout(transaction.spark, self.key[0], self.key)
        transaction.replace(self.stored_name, rows, layout)
        transaction.clear(
            self.log_name, rows.select(*self.key, "last_change_id").schema, layout
        )

    def apply(
        self, transaction: Transaction, changes: DataFrame, keep: Materializer
    ) -> "Accepted | None":
        """Merge and return the latest change per key, skipping stale or already applied changes."""
        latest_changes, bucket_column = self._latest(changes), self.key[0]
        incoming_keys = Wanted.of(self.clean_changes(changes), bucket_column)
        if not incoming_keys:
            return None
        applied_changes = incoming_keys.rows_in(
            transaction, self.log_name, bucket_column
        ).alias("applied")
        key_conditions = [f"latest.{column} = applied.{column}" for column in self.key]
        is_stale = " AND ".join(
            [*key_conditions, "latest.last_change_id <= applied.last_change_id"]
        )
        latest_changes = keep(
            latest_changes.alias("latest").join(
                applied_changes, F.expr(is_stale), "left_anti"
            )
        )
        accepted = Accepted(
            self, latest_changes, Wanted.of(latest_changes, bucket_column)
        )
        if not accepted.keys:
            return None

        deletes = latest_changes.filter(F.col("op") == DELETE)
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(self.log_name, latest_changes),
            lambda: transaction.merge(
                self.stored_name, accepted.surviving, delete=deletes
            ),
        )
        return accepted

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key. Unlike a window, this allows map-side aggregation."""
        value_columns = [name for name in self.columns if name not in self.key]
        change = F.struct(
            *value_columns, F.col("change_id").alias("last_change_id"), "op"
        )
        return (
            self.clean_changes(changes)
            .groupBy(*self.key)
            .agg(F.max_by(change, "change_id").alias("change"))
            .select(*self.key, "change.*")
        )


@dataclass(frozen=True)
class Accepted:
    """The changes applied to a source in one batch, and the values of their first key column."""

    source: CdcSource
    changes: DataFrame
    keys: Wanted

    @property
    def surviving(self) -> DataFrame:
        """The rows upserted by the changes, excluding deletes."""
        return self.changes.filter(F.col("op") != DELETE).drop("op")

    def replaced(self, before: Snapshot) -> DataFrame:
        """Return the rows matching :attr:`keys` in an earlier snapshot of the table."""
        return self.keys.rows_in(before, self.source.stored_name, self.source.key[0])


def to_raw_tier_schema(tier_history: DataFrame) -> DataFrame:
    """Cast staged tier history back to the raw schema so that it can be staged again."""
    return tier_history.withColumn("valid_from", F.col("valid_from").cast("string"))


def _clean_tier_snapshot(raw: DataFrame) -> DataFrame:
    return to_raw_tier_schema(deduplicate_tier_history(staging.TIER_HISTORY.apply(raw)))


def _clean_tier_changes(changes: DataFrame) -> DataFrame:
    staged = staging.TIER_HISTORY.apply(changes, "change_id", "op")
    return to_raw_tier_schema(staged.filter(F.col("valid_from").isNotNull()))


ORDERS = CdcSource("raw_orders", "cdc_orders", ("order_id",))
CUSTOMERS = CdcSource("raw_customers", "cdc_customers", ("crm_id",))
TIERS = CdcSource(
    "raw_tier_history",
    "cdc_tier_history",
    ("crm_id", "valid_from"),
    _clean_tier_snapshot,
    _clean_tier_changes,
)

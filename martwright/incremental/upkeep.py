"""Bootstrap a warehouse from a snapshot and update it incrementally from CDC feeds."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.incremental.marts import (
    rebuild_daily_revenue,
    refresh_recency,
    refresh_marts,
)
from martwright.incremental.sources import (
    CUSTOMERS,
    TIERS,
    CdcSource,
    to_raw_tier_schema,
)
from martwright.models import customers, staging
from martwright.models.star import AGGREGATES, CORE_MARTS, star_from_raw, published_name
from martwright.operators.broadcasts import sparing_broadcasts
from martwright.plans.marts import (
    EMAIL_LOOKUP,
    CLEANED_TIER_LOG,
    AGG_REVENUE_DAILY,
    DAILY_AGG_STATE,
    MART_SOURCES,
    is_current,
    mark_up_to_date,
    store_model,
    get_incremental_layout,
)
from martwright.plans.publish import define_staging_view
from martwright.settings import Settings
from martwright.sources.feeds import (
    NUM_BATCHES,
    multiplex_streams,
    open_feed,
    demultiplex_batch,
)
from martwright.sources.parquet import read_source
from martwright.sources.raw import import_sources, raw_name
from martwright.storage.scratch import workspace
from martwright.storage.warehouse import Snapshot, Transaction, Warehouse
from martwright.streaming.runner import run_stream


class IncrementalUpdater:
    """Applies the given sources' CDC feeds to a warehouse's raw tables and all of its marts."""

    def __init__(
        self,
        warehouse: Warehouse,
        source_dir: str,
        sources: Sequence[CdcSource],
        marts: Sequence[str] | None = (),
        settings: Settings | None = None,
    ) -> None:
        """Configure the updater to maintain ``marts`` in addition to any existing marts.

        If ``marts`` is None, only the raw tables are updated, which is sufficient before a rebuild.
        """
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._source_dir = source_dir
        self._sources = sources
        self._settings = settings or Settings.of(self._spark)
        self._marts = (
            [] if marts is None else _resolve_marts_to_refresh(warehouse, marts)
        )
        self._feeds = [source.feed for source in sources]
        self._start_mark = "-".join(["start", *self._feeds, *(marts or ())])

    def start(self) -> None:
        """Load raw tables not yet initialized for CDC, and build missing or stale marts."""
        commit_no = self._warehouse.commit_no + 1
        sources = set(self._sources)
        if self._marts and sources & {CUSTOMERS, TIERS}:
            sources |= {CUSTOMERS, TIERS}
        with sparing_broadcasts(
            self._spark
        ), self._warehouse.transaction() as transaction:
            required_tables = (
                MART_SOURCES if self._marts else [source.table for source in sources]
            )
            missing_tables = [
                table
                for table in required_tables
                if not transaction.has(raw_name(table))
            ]
            import_sources(transaction, self._source_dir, missing_tables)
            _promote_cleaned_tier_log(transaction)

            unloaded = [
                source for source in sources if not source.is_loaded(transaction)
            ]
            run_in_parallel(
                self._spark, *[partial(source.load, transaction) for source in unloaded]
            )
            transaction.progress |= {source.load_mark: commit_no for source in unloaded}
            if self._marts:
                self._build_outdated(transaction)
            if transaction.changed or self._start_mark not in transaction.progress:
                transaction.progress[self._start_mark] = commit_no

    def follow_feeds(self, batches: int = NUM_BATCHES) -> None:
        """Consume the feeds as streams, resuming where the previous call stopped."""
        stream = self._open_feeds(batches)
        with self._warehouse.transaction() as transaction:
            self.apply(transaction, [])
        run_stream(self._warehouse, self.name(), stream, self._apply_interleaved)

    def merge_feeds(self) -> None:
        """Apply the full feeds in one transaction, skipping changes that were already applied."""
        self.start()
        feeds = [
            read_source(self._spark, self._source_dir, feed) for feed in self._feeds
        ]
        with self._warehouse.transaction() as transaction:
            self.apply(transaction, feeds)

    def apply_due(self, cutoff: date | None) -> None:
        """Apply all pending changes, or those made before ``cutoff`` (UTC), in one transaction.

        Each incoming batch is read once. Its changes are buffered in a queue table until due.
        """
        stream = self._open_feeds(batches=1)
        queue_table = "_".join(["state.waiting", *self._feeds])

        def enqueue(transaction: Transaction, batch: DataFrame) -> None:
            transaction.append(queue_table, batch)

        run_stream(
            self._warehouse, f"queue-{self.name()}", stream, enqueue, may_watch=False
        )
        changed_at = F.coalesce(*[f"{feed}.changed_at" for feed in self._feeds])
        is_due = (
            changed_at < F.lit(str(cutoff)).cast("timestamp_ntz")
            if cutoff
            else F.lit(True)
        )
        with self._warehouse.transaction() as transaction:
            pending_changes = transaction.read(queue_table)
            if pending_changes.filter(is_due).isEmpty():
                self.apply(transaction, [])
            else:
                self._apply_interleaved(transaction, pending_changes.filter(is_due))
                transaction.replace(queue_table, pending_changes.filter(~is_due))

    def apply(self, transaction: Transaction, changes: Sequence[DataFrame]) -> None:
        """Apply one batch of changes per source, if any, and refresh recency as of today."""
        with sparing_broadcasts(self._spark), workspace(self._spark) as materializer:
            steps = [
                partial(source.apply, transaction, batch, materializer)
                for source, batch in zip(self._sources, changes)
            ]
            accepted = {
                result.source: result
                for result in run_in_parallel(self._spark, *steps)
                if result
            }
            if self._marts and accepted:
                refresh_marts(
                    self._warehouse, transaction, accepted, self._settings, materializer
                )
            if self._marts:
                refresh_recency(transaction, self._settings)

    def initial_tables(self) -> Snapshot:
        """Return the warehouse snapshot from before this updater first applied changes."""
        return self._warehouse.as_of(self._warehouse.progress[self._start_mark])

    def name(self) -> str:
        """Return a name based on the snapshot load commits, so that a reload replays the feeds."""
        progress = self._warehouse.progress
        return "-".join(
            f"{source.feed}.{progress[source.load_mark]}" for source in self._sources
        )

    def _open_feeds(self, batches: int) -> DataFrame:
        open_stream = partial(
            open_feed, self._warehouse, self._source_dir, batches=batches
        )
        _, *streams = run_in_parallel(
            self._spark,
            self.start,
            *[partial(open_stream, feed) for feed in self._feeds],
        )
        return multiplex_streams(dict(zip(self._feeds, streams)))

    def _apply_interleaved(self, transaction: Transaction, batch: DataFrame) -> None:
        self.apply(
            transaction, [demultiplex_batch(batch, feed) for feed in self._feeds]
        )

    def _build_outdated(self, transaction: Transaction) -> None:
        star = star_from_raw(transaction)
        star.settings = self._settings
        if not is_current(transaction, EMAIL_LOOKUP):
            layout = get_incremental_layout(transaction, EMAIL_LOOKUP)
            transaction.replace(EMAIL_LOOKUP, star.address_book, layout)
            mark_up_to_date(transaction, EMAIL_LOOKUP)

        stale_marts = [
            mart
            for mart in self._marts
            if published_name(mart) != AGG_REVENUE_DAILY
            and not is_current(transaction, published_name(mart))
        ]
        if stale_marts:
            star.use_stored("address_book", transaction.read(EMAIL_LOOKUP))
            star.use_stored(
                "members", customers.select_member_versions(star.address_book)
            )
        for mart in stale_marts:
            store_model(transaction, star, mart)
        is_revenue_current = is_current(transaction, AGG_REVENUE_DAILY) and is_current(
            transaction, DAILY_AGG_STATE
        )
        if "agg_revenue_daily" in self._marts and not is_revenue_current:
            rebuild_daily_revenue(transaction)


def _resolve_marts_to_refresh(
    snapshot: Snapshot, requested: Sequence[str]
) -> list[str]:
    """Return the requested and existing marts plus their dependencies, in build order."""
    all_marts = (*CORE_MARTS, *AGGREGATES)
    marts = {
        *requested,
        *[mart for mart in all_marts if snapshot.has(published_name(mart))],
    }
    if marts - {"fct_orders"}:
        marts |= set(CORE_MARTS)
    return [mart for mart in all_marts if mart in marts]


def _promote_cleaned_tier_log(transaction: Transaction) -> None:
    """After a build that quarantined tier rows, promote the cleaned log its marts used to raw."""
    cleaned_table = published_name("stg_tier_history")
    if transaction.has(cleaned_table):
        if transaction.progress.get(CLEANED_TIER_LOG) == transaction.version(
            TIERS.stored_name
        ):
            transaction.replace(
                TIERS.stored_name, to_raw_tier_schema(transaction.read(cleaned_table))
            )
        define_staging_view(transaction, staging.TIER_HISTORY)

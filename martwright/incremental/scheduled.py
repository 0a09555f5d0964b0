"""Scheduled jobs: a daily refresh of the lifetime table, and full rebuilds after applying CDC."""

import dataclasses
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import literal_date
from martwright.incremental.sources import CUSTOMERS, ORDERS, TIERS
from martwright.incremental.upkeep import IncrementalUpdater
from martwright.operators.frames import union_all
from martwright.plans.build import summarize_stored_models, rebuild
from martwright.plans.marts import AGG_CUSTOMER_LIFETIME
from martwright.registry import job
from martwright.settings import Settings
from martwright.sources.raw import load_missing
from martwright.storage.warehouse import Snapshot, Warehouse

SNAPSHOT_DAY = date(2026, 5, 1)
REFRESH_DAYS = "2026-05-16,2026-06-01,2026-06-02"
REBUILD_DAY = date(2026, 5, 16)

_SOURCES = (ORDERS, CUSTOMERS, TIERS)


def refresh_lifetime(warehouse: Warehouse, source_dir: str, today: date) -> DataFrame:
    """Apply changes made before ``today`` and recompute every customer's recency as of that date.

    Both updates are committed atomically. Only the affected customers' orders are reaggregated.
    """
    _create_lifetime_updater(warehouse, source_dir, today).apply_due(today)
    return warehouse.read(AGG_CUSTOMER_LIFETIME)


def apply_changes(
    warehouse: Warehouse, source_dir: str, cutoff: date | None = None
) -> None:
    """Apply all pending changes, or those made before ``cutoff``, to the raw tables only."""
    IncrementalUpdater(warehouse, source_dir, _SOURCES, marts=None).apply_due(cutoff)


@job
def lifetime_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: str = REFRESH_DAYS,
    snapshot_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Refresh the lifetime table for each run date and return its contents after each run.

    ``days`` is a comma-separated list of ascending dates. On restart, completed runs are skipped,
    except that the last date is always rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    updater = _create_lifetime_updater(warehouse, source_dir, snapshot_day)
    updater.start()
    run_dates = [date.fromisoformat(day) for day in days.split(",")]
    runs = {
        f"refresh-{day}-{updater.name()}": partial(
            refresh_lifetime, warehouse, source_dir, day
        )
        for day in run_dates
    }
    return union_all(
        snapshot.read(AGG_CUSTOMER_LIFETIME).select(
            literal_date(day).alias("run_date"), "*"
        )
        for day, snapshot in zip(run_dates, _run_in_order(warehouse, runs))
    )


@job
def rebuild_after_cdc(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REBUILD_DAY,
) -> DataFrame:
    """Rebuild with changes made before ``day``, then with all changes, and summarize both builds."""
    warehouse = Warehouse(spark, warehouse_dir)
    updater = IncrementalUpdater(warehouse, source_dir, _SOURCES, marts=None)
    updater.start()
    with warehouse.transaction() as transaction:
        load_missing(transaction, source_dir)

    def apply_and_rebuild(cutoff: date | None) -> None:
        apply_changes(warehouse, source_dir, cutoff)
        with warehouse.transaction() as transaction:
            rebuild(transaction)

    runs = {
        f"rebuild-{cutoff or 'all'}-{updater.name()}": partial(
            apply_and_rebuild, cutoff
        )
        for cutoff in (day, None)
    }
    return union_all(
        summarize_stored_models(snapshot).select(
            F.lit(build_no).cast("bigint").alias("build_no"),
            "model",
            "row_count",
            "net_total",
        )
        for build_no, snapshot in enumerate(_run_in_order(warehouse, runs), start=1)
    )


def _create_lifetime_updater(
    warehouse: Warehouse, source_dir: str, today: date
) -> IncrementalUpdater:
    settings = dataclasses.replace(Settings.of(warehouse.spark), today=today)
    return IncrementalUpdater(
        warehouse, source_dir, _SOURCES, ["agg_customer_lifetime"], settings
    )


def _run_in_order(
    warehouse: Warehouse, runs: dict[str, Callable[[], object]]
) -> list[Snapshot]:
    """Execute runs in order, skipping completed ones except the last; return a snapshot per run."""
    *_, last_run_name = runs
    for run_name, run in runs.items():
        if run_name == last_run_name or run_name not in warehouse.progress:
            run()
            with warehouse.transaction() as transaction:
                transaction.progress[run_name] = warehouse.commit_no
    return [warehouse.as_of(warehouse.progress[run_name]) for run_name in runs]

"""Detect drift between incrementally maintained marts and a full rebuild."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.incremental.sources import CUSTOMERS, ORDERS, TIERS
from martwright.incremental.upkeep import IncrementalUpdater
from martwright.models.star import AGGREGATES, CORE_MARTS, star_from_raw, published_name
from martwright.operators.frames import union_all
from martwright.quality import checks
from martwright.registry import job
from martwright.storage.warehouse import Snapshot, Warehouse

DRIFT_TABLE = "audit.mart_drift"

_MARTS = (*CORE_MARTS, *AGGREGATES)


def mart_drift(snapshot: Snapshot) -> DataFrame:
    """Compare each stored mart, row by row, with a rebuild from the stored raw tables."""
    rebuilt = star_from_raw(snapshot)
    rebuilt.keep("dim_customer", "wide_fact")
    return union_all(
        checks.compare_rows(
            snapshot.read(published_name(mart)), getattr(rebuilt, mart)
        ).select(F.lit(mart).alias("model"), "*")
        for mart in _MARTS
        if snapshot.has(published_name(mart))
    )


@job
def dq_mart_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all pending changes, then count the rows in each mart that differ from a full rebuild.

    This costs as much as a rebuild, so it is intended as a periodic audit of the cheaper
    incremental updates. If the update is rejected because the totals already fail reconciliation,
    the changes remain pending and the tables are compared in their current state.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with suppress(checks.DataQualityError):
        IncrementalUpdater(
            warehouse, source_dir, [ORDERS, CUSTOMERS, TIERS], _MARTS
        ).merge_feeds()
    return warehouse.replace(DRIFT_TABLE, mart_drift(warehouse))

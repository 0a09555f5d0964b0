"""History and audit jobs that read the full ordered CDC log, not just the latest change per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import ntz_to_utc
from martwright.incremental.sources import DELETE
from martwright.models import staging
from martwright.operators.frames import union_all
from martwright.operators.ordered import (
    NextNonNull,
    WindowMeasure,
    PreviousNonNull,
    RunningSum,
    compute_window_measures,
)
from martwright.registry import job
from martwright.sources.parquet import read_source
from martwright.storage.scratch import materialize

TRACKED_ATTRIBUTES = ("email", "region", "acquisition_channel")

# Sentinel change_id that sorts snapshot rows before every change.
_SNAPSHOT_POSITION = -(2**63)

_CHANGES_PER_SLICE = 16_384


def build_attribute_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each CRM record's tracked attributes."""
    states = union_all(
        [
            staging.CUSTOMERS.apply(snapshot).withColumn(
                "change_id", F.lit(_SNAPSHOT_POSITION)
            ),
            staging.CUSTOMERS.apply(changes, "change_id", "op", "changed_at"),
        ]
    )
    exists = ~F.col("op").eqNullSafe(DELETE)
    state = F.struct(F.when(exists, F.struct(*TRACKED_ATTRIBUTES)).alias("values"))
    states = states.select("crm_id", "change_id", "changed_at", state.alias("state"))
    transitions = (
        _add_ordered_measures(states, "crm_id", previous=PreviousNonNull("state"))
        .filter("state IS DISTINCT FROM previous")
        .select(
            "crm_id",
            "change_id",
            "state.values",
            ntz_to_utc("changed_at").alias("valid_from"),
            F.col("state.values").isNotNull().cast("int").alias("opens_version"),
        )
    )
    versions = _add_ordered_measures(
        materialize(transitions),
        "crm_id",
        version_no=RunningSum("opens_version"),
        valid_to=NextNonNull("valid_from"),
    )
    return (
        versions.filter("opens_version = 1")
        .select("crm_id", "version_no", "values.*", "valid_from", "valid_to")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


@job
def customer_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track customer email, region and channel history, which the dimension overwrites."""
    return build_attribute_history(
        read_source(spark, source_dir, "raw_customers"),
        read_source(spark, source_dir, "cdc_customers"),
    )


@job
def cdc_feed_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the order feed's changes, redeliveries and unexpected changes by date and operation.

    An unexpected change inserts an existing order, or updates or deletes a nonexistent one. This
    suggests that the feed has lost changes.
    """
    changes = (
        read_source(spark, source_dir, "cdc_orders")
        .groupBy(
            "order_id", "change_id", "op", F.to_date("changed_at").alias("change_date")
        )
        .agg((F.count("*") - 1).alias("repeats"))
    )
    snapshot_orders = read_source(spark, source_dir, "raw_orders").select(
        "order_id", F.lit(True).alias("in_snapshot")
    )
    existed_before = F.coalesce(
        F.col("previous_op") != DELETE, F.col("in_snapshot"), F.lit(False)
    )
    return (
        _add_ordered_measures(changes, "order_id", previous_op=PreviousNonNull("op"))
        .join(snapshot_orders, "order_id", "left")
        .groupBy("change_date", "op")
        .agg(
            F.count("*").alias("change_count"),
            F.sum("repeats").alias("repeat_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_if(existed_before == (F.col("op") == "insert")).alias(
                "unexpected_count"
            ),
        )
    )


def _add_ordered_measures(
    changes: DataFrame, key: str, **measures: WindowMeasure
) -> DataFrame:
    """Add window measures per key in ``change_id`` order, deduplicating redelivered changes."""
    slice_id = F.floor(F.col("change_id") / _CHANGES_PER_SLICE)
    return compute_window_measures(
        changes, key, ["change_id"], slice_id, measures, drop_copies=True
    )

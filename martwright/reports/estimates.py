"""Approximate reports that use fixed-size sketches where exact results need a full shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import url_path
from martwright.functions.times import utc_date
from martwright.models.star import open_star
from martwright.registry import job
from martwright.storage.warehouse import Warehouse
from martwright.web.events import tracked_events

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error below 1%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Counters per top-k sketch. Keeps the error of an item's count below 0.05% of the rows.
TRACKED_ITEMS = 10_000

# Minimum estimated share of rows for an item to be reported. It allows for the sketch error in
# both directions: items at 0.5% are never missed, and items below 0.4% never appear.
HEAVY_HITTER_SHARE = 0.0045

ACTIVE_SPANS_DAYS = (1, 7, 30)
GRAINS = ("month", "quarter", "year")

_MERGE_GROUPS = 512


@job
def approx_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct visitors (browser IDs) per day and over trailing 7- and 30-day windows."""
    daily_sketches = (
        tracked_events(open_star(spark, source_dir).stg_web_events)
        .groupBy(utc_date("event_timestamp").alias("day"))
        .agg(_distinct_sketch("anonymous_id").alias("sketch"))
    )
    age = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(ACTIVE_SPANS_DAYS)))))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            F.min(age).alias("youngest"),
            *[
                _distinct_estimate(F.when(age < days, F.col("sketch"))).alias(
                    f"visitors_{days}d"
                )
                for days in ACTIVE_SPANS_DAYS
            ],
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def roll_up_buyers(daily_summaries: DataFrame) -> DataFrame:
    """Merge daily buyer sketches into monthly, quarterly and yearly estimates per region."""
    period_starts = F.array(*[F.trunc("date_day", grain) for grain in GRAINS])
    periods = F.explode(F.map_from_arrays(F.lit(list(GRAINS)), period_starts))
    return (
        daily_summaries.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("order_count").alias("order_count"),
            _distinct_estimate(F.col("buyers")).alias("buyer_estimate"),
        )
    )


@job
def approx_buyer_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a buyer sketch per day and region, and estimate distinct buyers over longer periods."""
    daily = (
        open_star(spark, source_dir)
        .wide_sales.dropna(subset=["date_day", "customer_email"])
        .groupBy("date_day", "region")
        .agg(
            F.count("*").alias("order_count"),
            _distinct_sketch("customer_email").alias("buyers"),
        )
    )
    return roll_up_buyers(
        Warehouse(spark, warehouse_dir).replace("marts.agg_buyers_daily", daily)
    )


@job
def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value by month and tier at order time."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "net_amount", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        open_star(spark, source_dir)
        .wide_sales.dropna(subset=["date_day", "net_amount"])
        .groupBy(F.trunc("date_day", "month").alias("month_start"), "tier")
        .agg(
            F.count("*").alias("order_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


@job
def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the browser IDs, customers and pages that make up at least 0.5% of the clickstream."""
    item_columns = {
        "anonymous_id": F.col("anonymous_id"),
        "email": F.col("customer_email"),
        "path": url_path("page_url"),
    }
    items = (
        open_star(spark, source_dir)
        .stg_web_events.withColumns(item_columns)
        .unpivot([], list(item_columns), "item_kind", "item")
        .dropna()
    )
    # Merge in two stages so that no single task receives the sketches of every partition.
    items = items.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    sketches = items.groupBy("item_kind", "merge_group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(item, {TRACKED_ITEMS})").alias("sketch"),
    )
    merge_sql = f"approx_top_k_combine(sketch, {TRACKED_ITEMS})"
    top_k = int(2 / HEAVY_HITTER_SHARE)
    return (
        sketches.groupBy("item_kind")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_estimate({merge_sql}, {top_k})").alias("top"),
        )
        .select(
            "item_kind", "rows", F.inline("top").alias("item_value", "row_estimate")
        )
        .filter(F.col("row_estimate") >= F.col("rows") * HEAVY_HITTER_SHARE)
        .drop("rows")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a column, hashing it first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)


def _distinct_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))

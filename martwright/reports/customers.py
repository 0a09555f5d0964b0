"""Customer reports: cohort retention, order sequences, RFM scores and top customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, to_cents, total_amount, total_cents
from martwright.functions.times import HOUR, time_bucket, utc_date, utc_month
from martwright.models.orders import purchases
from martwright.models.star import open_star
from martwright.operators.frames import join_null_safe
from martwright.operators.ordered import (
    PreviousNonNull,
    RunningSum,
    compute_window_measures,
)
from martwright.operators.ranks import with_rank_bands
from martwright.registry import job
from martwright.storage.scratch import materialize

RFM_MEASURES = ("days_since_last_order", "lifetime_order_count", "lifetime_net_revenue")


def rfm_measures(lifetime: DataFrame) -> DataFrame:
    """Return recency, frequency and monetary value for customers with a non-null order date."""
    buyers = lifetime.filter(F.col("most_recent_order_date").isNotNull())
    return buyers.select("customer_key", *RFM_MEASURES)


@job
def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly retention and revenue for buyer cohorts defined by first purchase month."""
    monthly_activity = (
        purchases(open_star(spark, source_dir).stg_orders)
        .groupBy("customer_email", utc_month("order_timestamp").alias("month"))
        .agg(total_cents("net_amount").alias("cents"))
    )
    # Partitions in both windows have one row per month, regardless of order volume.
    first_month = F.min("month").over(Window.partitionBy("customer_email"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = F.months_between("month", "cohort_month").cast("bigint")
    return (
        monthly_activity.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"), F.sum("cents").alias("cents"))
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_buyers",
            (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
            from_cents("cents").alias("net_revenue"),
            from_cents(F.sum("cents").over(cohort_window)).alias("cumulative_revenue"),
        )
    )


@job
def order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each buyer's sales, with days since the previous sale and cumulative revenue."""
    orders = purchases(open_star(spark, source_dir).stg_orders).withColumns(
        {
            "one": F.lit(1),
            "day": utc_date("order_timestamp"),
            "cents": to_cents("net_amount"),
        }
    )
    return compute_window_measures(
        orders,
        key="customer_email",
        order=["order_timestamp", "order_id"],
        slice_by=time_bucket("order_timestamp", HOUR),
        measures={
            "order_no": RunningSum("one"),
            "previous_day": PreviousNonNull("day"),
            "cents_to_date": RunningSum("cents"),
        },
    ).select(
        "order_id",
        "customer_email",
        "order_no",
        F.datediff("day", "previous_day").cast("bigint").alias("days_since_previous"),
        from_cents("cents_to_date").alias("revenue_to_date"),
    )


@job
def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value using exact quintiles."""
    buyers = materialize(
        rfm_measures(open_star(spark, source_dir).agg_customer_lifetime)
    )
    ranking_exprs = {
        "recency_score": -F.col("days_since_last_order"),
        "frequency_score": F.col("lifetime_order_count"),
        "monetary_score": to_cents("lifetime_net_revenue"),
    }
    return with_rank_bands(buyers, 5, **ranking_exprs).select(
        "customer_key",
        *ranking_exprs,
        F.concat_ws("", *ranking_exprs).alias("rfm_code")
    )


@job
def top_customers_by_region(
    spark: SparkSession, source_dir: str, top: int = 20
) -> DataFrame:
    """List each region's top members by lifetime revenue, with their share of the region total."""
    revenue = F.col("lifetime_net_revenue")
    members = materialize(
        open_star(spark, source_dir)
        .agg_customer_lifetime.filter("NOT is_guest")
        .select("region", "crm_id", "current_tier", revenue)
    )
    # Spark pushes the row_number limit down to each input partition before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(revenue.desc(), "crm_id")
    )
    top_members = members.withColumn("region_rank", rank).filter(
        F.col("region_rank") <= top
    )
    region_totals = members.groupBy("region").agg(
        total_amount(revenue).alias("region_revenue")
    )
    return join_null_safe(top_members, region_totals, ["region"], "inner").select(
        "region",
        F.col("region_rank").cast("bigint"),
        "crm_id",
        "current_tier",
        revenue,
        F.try_divide(revenue, "region_revenue").alias("revenue_share"),
    )

"""Queries for the two dashboard charts, each backed by one aggregate table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import total_amount
from martwright.models.star import open_star
from martwright.registry import job


@job
def dash_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue per acquisition channel, with the month-over-month ratio."""
    monthly = (
        open_star(spark, source_dir)
        .agg_revenue_daily.filter(F.col("date_day").isNotNull())
        .groupBy(
            F.trunc("date_day", "month").alias("month_start"), "acquisition_channel"
        )
        .agg(
            total_amount("net_revenue").alias("net_revenue"),
            F.sum("order_count").alias("order_count"),
        )
    )
    window = Window.partitionBy("acquisition_channel").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly.select(
        "*",
        (F.col("net_revenue") / F.col("order_count")).alias("average_order_value"),
        F.when(is_consecutive_month, F.lag("net_revenue").over(window)).alias(
            "previous_revenue"
        ),
    ).withColumn("revenue_ratio", F.try_divide("net_revenue", "previous_revenue"))


@job
def dash_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customers, buyers and lifetime revenue per current tier, listing guests separately."""
    star = open_star(spark, source_dir)
    star.keep("members")
    tier_totals = star.agg_customer_lifetime.groupBy("is_guest", "current_tier").agg(
        F.count("*").alias("customer_count"),
        F.count_if(F.col("lifetime_order_count") > 0).alias("buyer_count"),
        F.sum("lifetime_order_count").alias("order_count"),
        total_amount("lifetime_net_revenue").alias("net_revenue"),
    )
    # An unpartitioned window is safe here because there is only one row per tier.
    total_customers = F.sum("customer_count").over(Window.partitionBy())
    return tier_totals.withColumn(
        "customer_share", F.col("customer_count") / total_customers
    )

"""Point-in-time loyalty tier reports, built on the SCD Type 2 customer dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, total_amount, total_cents
from martwright.functions.times import literal_date, utc_date
from martwright.models.customers import VERSION_PERIODS
from martwright.models.domains import TIERS
from martwright.models.orders import is_sale
from martwright.models.star import open_star
from martwright.registry import job


@job
def revenue_by_tier_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue by the buyer's tier at order time and their current tier."""
    star = open_star(spark, source_dir)
    customer_kind = (
        F.when(F.col("customer_key").isNull(), "unmatched")
        .when(F.col("is_guest"), "guest")
        .otherwise("member")
    )
    buyer_totals = (
        star.wide_sales.withColumns(
            {"customer_kind": customer_kind, "tier_at_order": F.col("tier")}
        )
        .groupBy("customer_kind", "tier_at_order", "crm_id", "customer_email")
        .agg(F.count("*").alias("orders"), total_cents("net_amount").alias("cents"))
    )
    current_tiers = star.members.filter("is_current").select(
        "crm_id", F.col("tier").alias("current_tier")
    )
    return (
        buyer_totals.join(current_tiers, "crm_id", "left")
        .groupBy("customer_kind", "tier_at_order", "current_tier")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("customer_email").alias("buyer_count"),
            from_cents(F.sum("cents")).alias("net_revenue"),
        )
    )


@job
def customers_as_of(
    spark: SparkSession, source_dir: str, day: date = date(2025, 6, 30)
) -> DataFrame:
    """Return each member's tier and cumulative spend as of the end of the given day."""
    star = open_star(spark, source_dir)
    as_of_date = literal_date(day)
    customer_totals = (
        star.stg_orders.filter(is_sale() & (utc_date("order_timestamp") <= as_of_date))
        .groupBy(F.col("customer_email").alias("email"))
        .agg(F.count("*").alias("orders"), total_amount("net_amount").alias("revenue"))
    )
    return (
        star.members.filter(VERSION_PERIODS.hold(as_of_date))
        .join(customer_totals, "email", "left")
        .select(
            "crm_id",
            "customer_key",
            "tier",
            F.datediff(as_of_date, "tier_valid_from")
            .cast("bigint")
            .alias("days_in_tier"),
            F.zeroifnull("orders").alias("order_count"),
            F.zeroifnull("revenue").alias("net_revenue"),
        )
    )


@job
def tier_headcount_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count members per tier and calendar day, and those whose tier period started that day.

    To avoid exploding members into daily rows, each period emits +1 on its first day and -1 on the
    day after its last. The headcount is the running sum of the net deltas per tier and day.
    """
    star = open_star(spark, source_dir)
    first_day, last_day = star.calendar.bounds()
    start = F.greatest("tier_valid_from", first_day)
    end = F.least("tier_valid_to", last_day)
    is_start = (F.col("tier_valid_from") == start).cast("int")
    deltas = F.stack(
        F.lit(2), start, F.lit(1), is_start, F.date_add(end, 1), F.lit(-1), F.lit(0)
    )
    daily_deltas = (
        star.members.filter(start <= end)
        .select("tier", deltas.alias("day", "change", "began"))
        .groupBy("tier", "day")
        .agg(F.sum("change").alias("change"), F.sum("began").alias("began"))
    )
    window = Window.partitionBy("tier").orderBy("day")
    headcounts = daily_deltas.withColumns(
        {
            "member_count": F.sum("change").over(window),
            "next_day": F.lead("day").over(window),
        }
    )
    started_count = F.when(F.col("date_day") == F.col("day"), F.col("began")).otherwise(
        0
    )
    return (
        headcounts.filter("member_count > 0")
        .withColumn("date_day", F.explode(F.sequence("day", F.date_sub("next_day", 1))))
        .select(
            "date_day", "tier", "member_count", started_count.alias("started_count")
        )
    )


@job
def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize tier transitions and the days customers spent in the previous tier."""
    customer_window = Window.partitionBy("crm_id").orderBy("valid_from")
    transition_window = Window.partitionBy("crm_id", "from_tier", "to_tier").orderBy(
        "valid_from"
    )
    transitions = (
        open_star(spark, source_dir)
        .tier_periods.withColumn("to_tier", F.lead("tier").over(customer_window))
        .withColumnRenamed("tier", "from_tier")
        .filter("NOT is_current")
        .withColumn("stay", F.datediff("valid_to", "valid_from") + 1)
        .withColumn("is_first_of_kind", F.row_number().over(transition_window) == 1)
    )
    rank_diff = _tier_rank("to_tier") - _tier_rank("from_tier")
    direction = (
        F.when(rank_diff > 0, "up")
        .when(rank_diff < 0, "down")
        .when(rank_diff == 0, "same")
    )
    # The exact median keeps one counter per distinct duration, regardless of the row count.
    return transitions.groupBy("from_tier", "to_tier").agg(
        direction.otherwise("unknown").alias("direction"),
        F.count("*").alias("move_count"),
        F.count_if("is_first_of_kind").alias("customer_count"),
        F.avg("stay").alias("mean_days"),
        F.median("stay").alias("median_days"),
    )


def _tier_rank(column: str) -> Column:
    return F.nullifzero(F.array_position(F.lit(list(TIERS)), F.col(column)))

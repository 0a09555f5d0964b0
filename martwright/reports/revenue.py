"""Revenue reports over time and by dashboard filter dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, total_amount, total_cents
from martwright.functions.times import utc_month
from martwright.models.calendar import Calendar
from martwright.models.orders import is_sale
from martwright.models.star import open_star
from martwright.registry import job


@job
def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube sales totals and exact buyer counts by month, region and acquisition channel.

    The ``all_*`` flags distinguish subtotal rows from groups whose value is actually null.
    """
    grouping_flags = {
        "month_start": "all_months",
        "region": "all_regions",
        "acquisition_channel": "all_channels",
    }
    # The cube expands its input eightfold, so pre-aggregate sales by buyer.
    buyer_totals = (
        open_star(spark, source_dir)
        .wide_sales.withColumn("month_start", F.trunc("date_day", "month"))
        .groupBy(*grouping_flags, "customer_email")
        .agg(F.count("*").alias("orders"), total_cents("net_amount").alias("cents"))
    )
    return (
        buyer_totals.cube(*grouping_flags)
        .agg(
            *[
                (F.grouping(column) == 1).alias(flag)
                for column, flag in grouping_flags.items()
            ],
            F.sum("orders").alias("order_count"),
            from_cents(F.sum("cents")).alias("net_revenue"),
            F.count_distinct("customer_email").alias("buyer_count"),
        )
        .select(
            *grouping_flags.values(),
            *grouping_flags,
            "order_count",
            "net_revenue",
            "buyer_count",
        )
    )


@job
def revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders and revenue for every day in the date dimension, to chart by any date part."""
    star = open_star(spark, source_dir)
    daily_totals = star.sales.groupBy("date_key").agg(
        F.count("*").alias("orders"), total_amount("net_amount").alias("revenue")
    )
    return star.dim_date.join(daily_totals, "date_key", "left").select(
        *star.dim_date.columns,
        F.zeroifnull("orders").alias("order_count"),
        F.zeroifnull("revenue").alias("net_revenue"),
    )


@job
def revenue_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders and revenue for every calendar week, with weekend subtotals."""
    is_weekend = F.col("is_weekend")
    return (
        revenue_calendar(spark, source_dir)
        .groupBy("year", "week_of_year")
        .agg(
            F.min("date_day").alias("first_day"),
            F.count("*").alias("day_count"),
            F.sum("order_count").alias("order_count"),
            total_amount("net_revenue").alias("net_revenue"),
            F.zeroifnull(F.sum(F.when(is_weekend, F.col("order_count")))).alias(
                "weekend_orders"
            ),
            total_amount("net_revenue", where=is_weekend).alias("weekend_revenue"),
        )
    )


def regional_series(daily_revenue: DataFrame, calendar: Calendar) -> DataFrame:
    """Return revenue (``cents``) and ``orders`` per region and calendar day, zero-filling gaps."""
    daily_totals = (
        daily_revenue.filter(F.col("date_day").isNotNull())
        .groupBy("region", "date_day")
        .agg(
            total_cents("net_revenue").alias("cents"),
            F.sum("order_count").alias("orders"),
        )
    )
    # A region has at most one row per calendar day, which bounds the window partition size. Each
    # row is exploded to fill the gap after it, and the first row also fills the gap before it.
    day = F.col("date_day")
    region_window = Window.partitionBy("region").orderBy("date_day")
    first_day, last_day = calendar.bounds()
    date_ranges = daily_totals.withColumns(
        {
            "covers_from": F.when(
                F.row_number().over(region_window) == 1, first_day
            ).otherwise(day),
            "covers_to": F.coalesce(
                F.date_sub(F.lead(day).over(region_window), 1), last_day
            ),
        }
    )
    return date_ranges.withColumn(
        "day", F.explode(F.sequence("covers_from", "covers_to"))
    ).select(
        "region",
        F.col("day").alias("date_day"),
        *[
            F.when(F.col("day") == day, F.col(c)).otherwise(0).alias(c)
            for c in ("cents", "orders")
        ],
    )


@job
def revenue_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily revenue per region, with rolling 7-day, 28-day and year-to-date totals."""
    star = open_star(spark, source_dir)
    region_window = Window.partitionBy("region").orderBy("date_day")
    windows = {
        "revenue_7d": region_window.rowsBetween(-6, 0),
        "revenue_28d": region_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("region", F.year("date_day")).orderBy(
            "date_day"
        ),
    }
    return regional_series(star.agg_revenue_daily, star.calendar).select(
        "region",
        "date_day",
        from_cents("cents").alias("net_revenue"),
        *[
            from_cents(F.sum("cents").over(window)).alias(name)
            for name, window in windows.items()
        ],
    )


@job
def channel_refunds_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report gross sales, discounts and refunds per month and order channel."""
    sale_filter = is_sale()
    return (
        open_star(spark, source_dir)
        .stg_orders.groupBy(
            utc_month("order_timestamp").alias("month_start"), "channel"
        )
        .agg(
            F.count_if(sale_filter).alias("sale_count"),
            F.count_if(~sale_filter).alias("refund_count"),
            total_amount("gross_amount", where=sale_filter).alias("gross_sales"),
            total_amount("discount_amount", where=sale_filter).alias("discounts"),
            total_amount("net_amount", where=sale_filter).alias("net_sales"),
            total_amount(-F.col("net_amount"), where=~sale_filter).alias(
                "refunded_amount"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(discounts, gross_sales) AS discount_rate",
            "refund_count / (sale_count + refund_count) AS refund_rate",
        )
    )

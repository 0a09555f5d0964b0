"""A four-week forecast of each region's daily revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import from_cents
from martwright.functions.times import literal_date
from martwright.models.star import open_star
from martwright.registry import job
from martwright.reports.revenue import regional_series
from martwright.storage.scratch import materialize

CUTOFF = date(2026, 4, 3)
HORIZON_DAYS = 28

# Lookback windows, in days before the cutoff, for a region's level and for the baseline.
LEVEL_DAYS = 56
BASELINE_DAYS = 28


def forecast_regions(series: DataFrame, cutoff: date) -> DataFrame:
    """Forecast gap-free regional time series as the region's level times a day-of-week weight.

    Weekly seasonality is pooled over the full history of all regions, so small regions benefit
    from larger ones' data. The level is the median of recent deseasonalized revenue, which makes
    it robust to outliers such as a promotion or a single very large order.
    """
    daily_revenue = series.withColumns(
        {
            "ahead": F.datediff("date_day", literal_date(cutoff)),
            "weekday": F.dayofweek("date_day"),
        }
    )
    days_ahead = F.col("ahead")
    past_revenue = F.when(days_ahead < 0, F.greatest("cents", F.lit(0)))
    weekday_weights = daily_revenue.groupBy("weekday").agg(
        F.avg(past_revenue).alias("weight")
    )
    forecast_day = F.struct("date_day", "weight", "cents")
    region_stats = (
        daily_revenue.join(F.broadcast(weekday_weights), "weekday")
        .groupBy("region")
        .agg(
            F.sum(F.when(days_ahead < 0, F.col("orders"))).alias("past_orders"),
            F.median(
                F.when(
                    days_ahead.between(-LEVEL_DAYS, -1), F.try_divide("cents", "weight")
                )
            ).alias("level"),
            F.sum(F.when(days_ahead.between(-BASELINE_DAYS, -1), F.col("cents"))).alias(
                "recent"
            ),
            F.collect_list(
                F.when(days_ahead.between(0, HORIZON_DAYS - 1), forecast_day)
            ).alias("horizon"),
        )
    )
    return (
        region_stats.filter("past_orders > 0")
        .select("*", F.inline("horizon"))
        .select(
            "region",
            "date_day",
            from_cents(F.greatest(F.expr("level * weight"), F.lit(0))).alias(
                "forecast_revenue"
            ),
            (from_cents("recent") / BASELINE_DAYS).alias("baseline_revenue"),
            from_cents("cents").alias("actual_revenue"),
        )
    )


@job
def learn_revenue_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each region's revenue from the cutoff on, alongside a naive baseline and actuals."""
    star = open_star(spark, source_dir)
    series = materialize(regional_series(star.agg_revenue_daily, star.calendar))
    return forecast_regions(series, cutoff)

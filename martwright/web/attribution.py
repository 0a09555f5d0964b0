"""Last-touch attribution of orders to web sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import HOUR, shift, time_bucket
from martwright.models.orders import is_sale, purchases
from martwright.models.star import open_star
from martwright.operators.frames import union_all
from martwright.operators.ordered import (
    PreviousNonNull,
    RunningSum,
    compute_window_measures,
)
from martwright.registry import job
from martwright.storage.scratch import materialize
from martwright.web.sessions import build_browser_sessions

LOOKBACK = timedelta(hours=168)

# Marker types on a buyer's timeline. Their tie-break order makes both lookback bounds inclusive.
_LOOKBACK_OPENS, _SESSION_STARTS, _ORDER_PLACED = range(3)


def attribute_orders(
    orders: DataFrame, sessions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each staged sale to the buyer's last session that started in the lookback window.

    Also counts the sessions started in that window. Joining orders to sessions would be quadratic
    for a busy account, so both are unioned into one timeline per buyer, and the count is the
    difference of two running totals.
    """
    touch = F.struct("anonymous_id", "session_start", "landing_url")
    session_markers = (
        sessions.filter(F.col("customer_email").isNotNull())
        .groupBy("customer_email", F.col("session_start").alias("at"))
        .agg(F.count("*").alias("sessions"), F.min(touch).alias("touch"))
        .withColumn("mark", F.lit(_SESSION_STARTS))
    )
    lookback_bounds = F.create_map(
        F.lit(_LOOKBACK_OPENS),
        shift("order_timestamp", -lookback),
        F.lit(_ORDER_PLACED),
        F.col("order_timestamp"),
    )
    order_markers = purchases(orders).select(
        "order_id", "customer_email", F.explode(lookback_bounds).alias("mark", "at")
    )
    timeline = compute_window_measures(
        union_all([materialize(session_markers), order_markers]),
        key="customer_email",
        order=["at", "mark"],
        slice_by=time_bucket("at", HOUR),
        measures={
            "sessions_so_far": RunningSum("sessions"),
            "last_touch": PreviousNonNull("touch"),
        },
    )

    is_order_placed = F.col("mark") == _ORDER_PLACED
    boundary_totals = timeline.filter(F.col("mark") != _SESSION_STARTS).select(
        "order_id",
        (F.col("sessions_so_far") * F.when(is_order_placed, 1).otherwise(-1)).alias(
            "touches"
        ),
        F.when(is_order_placed, F.col("last_touch")).alias("touch"),
    )
    return (
        union_all(
            [orders.filter(is_sale()).select("order_id", "net_amount"), boundary_totals]
        )
        .groupBy("order_id")
        .agg(
            F.max("net_amount").alias("net_amount"),
            F.zeroifnull(F.sum("touches")).alias("touch_count"),
            F.when(F.sum("touches") > 0, F.max("touch")).alias("touch"),
        )
        .select("order_id", "net_amount", "touch_count", "touch.*")
    )


@job
def order_session_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each sale to the last session that its buyer started in the preceding week."""
    star = open_star(spark, source_dir)
    return attribute_orders(
        star.stg_orders, build_browser_sessions(star.stg_web_events)
    )

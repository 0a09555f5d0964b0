"""Daily revenue and customer lifetime aggregates for dashboards. Both exclude refunds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import from_cents, to_cents, total_cents
from martwright.functions.times import date_from_key, literal_date, utc_date
from martwright.models.customers import guest_key
from martwright.models.orders import is_sale
from martwright.operators.frames import union_all

BUYER_GRAIN = ("acquisition_channel", "region")
DAILY_GRAIN = ("date_day", *BUYER_GRAIN)

# Integer measures that daily revenue is derived from. They are additive across distinct buyers.
_ADDITIVE_MEASURES = ("cents", "amount_count", "order_count", "customer_count")


def build_daily_revenue(wide_fact: DataFrame) -> DataFrame:
    """Aggregate sales by day and by the buyer's acquisition channel and region.

    Guest and unmatched orders are grouped together under a null channel and region.
    """
    return finalize_daily_revenue(
        _roll_up_daily(_aggregate_per_buyer(wide_fact, *DAILY_GRAIN))
    )


def daily_totals_from_marts(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the additive totals for :func:`build_daily_revenue` from a stored fact and dimension.

    The fact is pre-aggregated to one row per buyer and day, so no account can skew the join.
    """
    return _roll_up_daily(
        _aggregate_per_buyer(fact, "date_key")
        .withColumn("date_day", date_from_key("date_key"))
        .join(dimension.select("customer_key", *BUYER_GRAIN), "customer_key", "left")
    )


def apply_totals_delta(
    totals: DataFrame, minus: DataFrame, plus: DataFrame
) -> DataFrame:
    """Subtract changed buyers' old totals, add their new ones and drop groups with no orders."""
    retractions = minus.withColumns({name: -F.col(name) for name in _ADDITIVE_MEASURES})
    return _roll_up_daily(union_all([totals, retractions, plus])).filter(
        "order_count > 0"
    )


def finalize_daily_revenue(totals: DataFrame) -> DataFrame:
    """Convert additive totals to daily revenue, which is null if all order amounts are null."""
    revenue = F.when(F.col("amount_count") > 0, from_cents("cents")).alias(
        "net_revenue"
    )
    return totals.select(*DAILY_GRAIN, revenue, "order_count", "customer_count")


def build_customer_lifetime(
    dimension: DataFrame, fact: DataFrame, as_of: date
) -> DataFrame:
    """Compute lifetime sales metrics for each current customer.

    Sales are joined on email. The customer key identifies a single tier period, so joining on it
    would drop orders from earlier periods and orders placed before the first period.
    """
    current = dimension.filter("is_current")
    return _finalize_lifetime(
        current.join(aggregate_sales_by_email(fact), "email", "left"), as_of
    )


def aggregate_sales_by_email(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sales per ``email``, keeping emails that have only refunded orders."""
    sold_at = F.when(is_sale(), F.col("order_timestamp"))
    return fact.groupBy(F.col("customer_email").alias("email")).agg(
        F.min(sold_at).alias("first_at"),
        F.max(sold_at).alias("last_at"),
        F.count_if(is_sale()).alias("orders"),
        from_cents(F.sum(F.when(is_sale(), to_cents("net_amount")))).alias("revenue"),
        *extra_aggs,
    )


def aggregate_buyer_totals(wide_fact: DataFrame) -> DataFrame:
    """Return :func:`aggregate_sales_by_email` with a ``by_guest`` flag for each email."""
    return aggregate_sales_by_email(wide_fact, F.max("is_guest").alias("by_guest"))


def build_lifetime_from_totals(
    members: DataFrame, totals: DataFrame, as_of: date
) -> DataFrame:
    """Compute :func:`build_customer_lifetime` from totals, without rescanning orders for guests."""
    is_member = F.col("customer_key").isNotNull()
    customers = (
        members.filter("is_current")
        .join(totals, "email", "full")
        .filter(is_member | F.col("by_guest"))
        .withColumn("is_guest", ~is_member)
        .withColumn("customer_key", F.coalesce("customer_key", guest_key("email")))
    )
    return _finalize_lifetime(customers, as_of)


def with_recency_as_of(lifetime: DataFrame, as_of: date) -> DataFrame:
    """Recompute recency in :func:`build_customer_lifetime` output without reading any orders."""
    recency_days = _days_since_last_order(F.col("most_recent_order_date"), as_of)
    return lifetime.withColumn("days_since_last_order", recency_days)


def _finalize_lifetime(customers: DataFrame, as_of: date) -> DataFrame:
    return customers.select(
        "customer_key",
        "crm_id",
        "is_guest",
        F.col("tier").alias("current_tier"),
        "region",
        "acquisition_channel",
        utc_date("first_at").alias("first_order_date"),
        utc_date("last_at").alias("most_recent_order_date"),
        _days_since_last_order(utc_date("last_at"), as_of).alias(
            "days_since_last_order"
        ),
        F.zeroifnull("orders").alias("lifetime_order_count"),
        F.zeroifnull("revenue").alias("lifetime_net_revenue"),
        F.try_divide("revenue", "orders").alias("average_order_value"),
    )


def _days_since_last_order(last_order_date: Column, as_of: date) -> Column:
    return F.datediff(literal_date(as_of), last_order_date).cast("bigint")


def _aggregate_per_buyer(fact: DataFrame, *grain: str) -> DataFrame:
    return (
        fact.filter(is_sale())
        .groupBy("customer_key", *grain)
        .agg(
            total_cents("net_amount").alias("cents"),
            F.count("net_amount").alias("amount_count"),
            F.count("*").alias("order_count"),
        )
        .withColumn("customer_count", F.col("customer_key").isNotNull().cast("int"))
    )


def _roll_up_daily(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAILY_GRAIN).agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    )

"""The order fact table: each order joined to the customer version valid on the order date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import date_key, utc_date
from martwright.models.calendar import Calendar
from martwright.models.customers import (
    VERSION_PERIODS,
    select_distinct_emails,
    guest_key,
    select_member_versions,
)
from martwright.models.domains import REFUNDED
from martwright.operators.frames import prevent_filter_pushdown
from martwright.operators.skew import HotKeys
from martwright.sources.schemas import RAW_SCHEMAS

FACT_COLUMNS = (
    "order_id",
    "customer_key",
    "date_key",
    *RAW_SCHEMAS["raw_orders"].names[1:],
)
BUYER_COLUMNS = (
    "crm_id",
    "is_guest",
    "tier",
    "tier_valid_from",
    "region",
    "acquisition_channel",
)


def is_sale() -> Column:
    """Return a predicate for orders that count toward revenue, which excludes only refunds."""
    return F.col("status") != REFUNDED


def purchases(orders: DataFrame) -> DataFrame:
    """Return staged sales usable for purchase history: those with an email and a timestamp."""
    return prevent_filter_pushdown(orders, "customer_email", "order_timestamp").filter(
        is_sale()
        & (F.col("customer_email") != "")
        & F.col("order_timestamp").isNotNull()
    )


def build_wide_fact(
    orders: DataFrame, lookup: DataFrame, calendar: Calendar, *extra_cols: str
) -> DataFrame:
    """Build the wide fact by joining staged orders to the CRM customer lookup.

    The result has the fact columns, the matching version's ``BUYER_COLUMNS`` and ``extra_cols``,
    ``order_date``, and ``date_day`` (the order date, or null if outside the calendar). Orders with
    no matching version are kept with a null key. An order whose email is shared by several CRM
    records fans out to one row per record.
    """
    hot_keys = HotKeys.of(orders, "customer_email")
    with_crm_email = hot_keys.left_join(
        _with_date_columns(orders, calendar),
        select_distinct_emails(lookup).toDF("crm_email"),
        keys=("customer_email", "crm_email"),
        spread_by=F.unix_date("order_date"),
    )
    with_version = VERSION_PERIODS.look_up(
        with_crm_email,
        select_member_versions(lookup),
        "customer_email",
        "order_date",
        hot_keys,
    )
    is_guest = F.col("crm_email").isNull() & F.col("customer_email").isNotNull()
    derived_cols = {
        "customer_key": F.coalesce(
            "customer_key", F.when(is_guest, guest_key("customer_email"))
        ),
        "is_guest": F.coalesce("is_guest", F.when(is_guest, True)),
        "date_key": date_key("date_day"),
    }
    return with_version.withColumns(derived_cols).select(
        *FACT_COLUMNS, *BUYER_COLUMNS, *extra_cols, "order_date", "date_day"
    )


def denormalize_fact(
    fact: DataFrame, dimension: DataFrame, calendar: Calendar
) -> DataFrame:
    """Rebuild the output of :func:`build_wide_fact` from a stored fact and dimension."""
    hot_keys = HotKeys.of(fact, "customer_key")
    return hot_keys.left_join(
        _with_date_columns(fact, calendar),
        dimension.select(F.col("customer_key").alias("version_key"), *BUYER_COLUMNS),
        keys=("customer_key", "version_key"),
        spread_by=F.xxhash64("order_timestamp"),
    ).drop("version_key")


def prepare_fact_for_write(wide_fact: DataFrame) -> DataFrame:
    """Select the fact columns and sort each partition by date to enable data skipping on read."""
    return wide_fact.select(*FACT_COLUMNS).sortWithinPartitions("date_key")


def _with_date_columns(orders: DataFrame, calendar: Calendar) -> DataFrame:
    day = utc_date("order_timestamp")
    return orders.withColumns(
        {"order_date": day, "date_day": F.when(calendar.holds(day), day)}
    )

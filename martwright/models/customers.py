"""The customer dimension: a Type 2 slowly changing dimension (SCD2) that tracks loyalty tier.

Members have one version per tier period. Guests, who ordered with an email that is not in the CRM,
have a single version that is always valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import surrogate_key
from martwright.operators.frames import missing_values, union_all
from martwright.operators.periods import ValidityPeriods

TIER_PERIODS = ValidityPeriods("crm_id", "valid_from", "valid_to")
VERSION_PERIODS = ValidityPeriods("email", "tier_valid_from", "tier_valid_to")


def deduplicate_tier_history(tier_history: DataFrame) -> DataFrame:
    """Deduplicate staged tier history to one row per customer and day, keeping ``max(tier)``."""
    return (
        tier_history.filter(F.col("valid_from").isNotNull())
        .groupBy("crm_id", "valid_from")
        .agg(F.max("tier").alias("tier"))
        .select("crm_id", "tier", "valid_from")
    )


def tier_periods(tier_history: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping periods from :func:`deduplicate_tier_history` output."""
    return TIER_PERIODS.close(tier_history).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def build_member_versions(customers: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one dimension row per staged CRM record and tier period."""
    return customers.join(periods, "crm_id").select(
        surrogate_key("crm_id", "valid_from").alias("customer_key"),
        *customers.columns,
        "tier",
        F.col("valid_from").alias("tier_valid_from"),
        F.col("valid_to").alias("tier_valid_to"),
        "is_current",
        F.lit(False).alias("is_guest"),
    )


def find_guest_emails(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each ``email`` in the staged orders that has no CRM record.

    Avoids ``NOT IN``, which would broadcast the entire CRM table and return no rows if any CRM
    email were null.
    """
    return missing_values(
        "email", orders.withColumnRenamed("customer_email", "email"), customers
    )


def guest_key(email_col: str) -> Column:
    """Return a guest's surrogate key. It depends only on the email, so no lookup is needed."""
    return surrogate_key(email_col)


def build_guest_versions(guests: DataFrame) -> DataFrame:
    """Return one dimension row per guest ``email``, with only the columns that apply to guests."""
    return guests.select(
        guest_key("email").alias("customer_key"),
        "email",
        F.lit(True).alias("is_current"),
        F.lit(True).alias("is_guest"),
    )


def build_customer_dimension(members: DataFrame, guests: DataFrame) -> DataFrame:
    """Union the member versions with one version per guest email."""
    return union_all([members, build_guest_versions(guests)])


def address_book(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Build the customer key lookup for orders: member versions plus one row per CRM record.

    An order whose email is not in the lookup is a guest order, so guests need not be precomputed.
    """
    crm_emails = customers.select("crm_id", "email")
    return union_all([members.withColumn("is_version", F.lit(True)), crm_emails])


def select_member_versions(lookup: DataFrame) -> DataFrame:
    """Return the member versions from an :func:`address_book` lookup."""
    return lookup.filter("is_version").drop("is_version")


def select_distinct_emails(lookup: DataFrame) -> DataFrame:
    """Return distinct emails in an :func:`address_book` lookup, including those with no version."""
    return lookup.filter("is_version IS NULL").select("email").distinct()

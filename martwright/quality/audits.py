"""Data quality audits that report issues in more detail than a pass/fail test."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.money import from_cents, to_cents
from martwright.functions.times import utc_date
from martwright.models.calendar import Calendar
from martwright.models.customers import VERSION_PERIODS
from martwright.models.domains import EVENT_TYPES, ORDER_STATUSES, TIERS
from martwright.models.orders import is_sale
from martwright.models.star import open_star
from martwright.operators.frames import (
    prevent_filter_pushdown,
    count_rows,
    literal_frame,
    union_all,
)
from martwright.quality import checks
from martwright.registry import job
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse

KEY_COLUMNS = (
    ("stg_customers", "email"),
    ("stg_orders", "order_id"),
    ("stg_web_events", "event_id"),
    ("dim_customer", "customer_key"),
    ("fct_orders", "order_id"),
    ("agg_customer_lifetime", "customer_key"),
    ("agg_customer_lifetime", "crm_id"),
)

ALLOWED_VALUES = {
    ("stg_tier_history", "tier"): TIERS,
    ("stg_orders", "status"): ORDER_STATUSES,
    ("stg_web_events", "event_type"): EVENT_TYPES,
}

# Referential integrity checks: name -> ((child model, column), (parent model, column)).
RELATIONSHIPS = {
    "order_customer": (
        ("fct_orders", "customer_key"),
        ("dim_customer", "customer_key"),
    ),
    "order_date": (("fct_orders", "date_key"), ("dim_date", "date_key")),
    "tier_customer": (("stg_tier_history", "crm_id"), ("stg_customers", "crm_id")),
    "customer_tier": (("stg_customers", "crm_id"), ("tier_periods", "crm_id")),
    "event_customer": (("stg_web_events", "customer_email"), ("dim_customer", "email")),
}


@job
def dq_tier_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate tier records by customer and date, flagging those with conflicting tiers."""
    return (
        open_star(spark, source_dir)
        .stg_tier_history.groupBy("crm_id", "valid_from")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("tier")).alias("tier_count"),
        )
        .filter("row_count > 1")
        .withColumn("is_conflict", F.col("tier_count") > 1)
    )


@job
def dq_unique_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls and duplicates in the key columns of every layer."""
    star = open_star(spark, source_dir)
    star.keep("dim_customer")
    key_dfs = [
        getattr(star, model).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            F.lit(True).alias("is_row"),
        )
        for model, column in KEY_COLUMNS
    ]
    all_columns = literal_frame(spark, KEY_COLUMNS, "model string, column_name string")
    is_duplicate = F.col("value").isNotNull() & (F.col("rows") > 1)
    return (
        union_all([*key_dfs, all_columns])
        .groupBy("model", "column_name", "value")
        .agg(F.count("is_row").alias("rows"))
        .groupBy("model", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(F.col("value").isNull()).alias("null_count"),
            F.count_if(is_duplicate).alias("duplicate_values"),
            _count_rows_where(is_duplicate).alias("duplicate_rows"),
        )
        .selectExpr(
            "*", "duplicate_values = 0 AS is_unique", "null_count = 0 AS is_not_null"
        )
    )


@job
def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the tiers, order statuses and event types that are not in the allowed values."""
    star = open_star(spark, source_dir)
    return union_all(
        checks.accepted_values(getattr(star, model), column, allowed).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "*"
        )
        for (model, column), allowed in ALLOWED_VALUES.items()
    )


@job
def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity by counting the unmatched child rows in each relationship."""
    star = open_star(spark, source_dir)
    star.keep("dim_customer")
    key_dfs = [
        getattr(star, model).select(
            F.lit(relation).alias("relation"),
            F.col(column).cast("string").alias("value"),
            F.lit(True).alias(side_flag),
        )
        for relation, sides in RELATIONSHIPS.items()
        for side_flag, (model, column) in zip(("in_child", "in_parent"), sides)
    ]
    all_relations = literal_frame(
        spark, [(name,) for name in RELATIONSHIPS], "relation string"
    )
    is_unmatched = F.col("value").isNotNull() & F.col("in_parent").isNull()
    return (
        union_all([*key_dfs, all_relations])
        .groupBy("relation", "value")
        .agg(F.count("in_child").alias("rows"), F.max("in_parent").alias("in_parent"))
        .groupBy("relation")
        .agg(
            F.sum("rows").alias("child_rows"),
            _count_rows_where(F.col("value").isNull()).alias("null_rows"),
            _count_rows_where(is_unmatched).alias("unmatched_rows"),
            F.count_if(is_unmatched).alias("unmatched_values"),
        )
        .withColumn("passed", F.col("unmatched_rows") == 0)
    )


@job
def dq_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orders duplicated by join fan-out on a shared CRM email, with the excess revenue.

    Raises ``DataQualityError`` if a staged order is missing from the fact table.
    """
    star = open_star(spark, source_dir)
    fact = materialize(
        star.wide_fact.select("order_id", "customer_email", "net_amount", "crm_id")
    )
    checks.assert_tests_pass(
        orders_reach_fact=checks.relationship(star.stg_orders, fact, "order_id")
    )
    return (
        fact.join(checks.unique(fact, "order_id"), "order_id", "left_semi")
        .groupBy("order_id", "customer_email")
        .agg(
            F.count("*").alias("fact_rows"),
            F.array_join(F.sort_array(F.collect_list("crm_id")), ",").alias("crm_ids"),
            from_cents(to_cents(F.max("net_amount")) * (F.count("*") - 1)).alias(
                "excess_net_amount"
            ),
        )
    )


@job
def dq_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List pairs of member versions with the same email and overlapping validity periods."""
    members = open_star(spark, source_dir).members
    versions = materialize(
        members.select(
            "email", "crm_id", "customer_key", "tier_valid_from", "tier_valid_to"
        )
    )
    emails = versions.groupBy("email").agg(
        (F.count_distinct("crm_id") > 1).alias("is_shared")
    )
    versions = versions.join(emails.filter("is_shared"), "email", "left_semi")

    # Two versions overlap if and only if one starts within the other's validity period.
    version = F.struct("crm_id", "customer_key", "tier_valid_from", "tier_valid_to")
    version_starts = versions.select(
        "email",
        F.col("tier_valid_from").alias("overlap_from"),
        version.alias("starting"),
    )
    active_versions = VERSION_PERIODS.valid_at_starts(versions, "overlap_from").select(
        "email", "overlap_from", version.alias("running")
    )
    version_a = F.least("starting", "running")
    version_b = F.greatest("starting", "running")
    return (
        version_starts.join(active_versions, ["email", "overlap_from"])
        .filter(
            "running.tier_valid_from < overlap_from OR running.crm_id < starting.crm_id"
        )
        .select(
            "email",
            version_a["crm_id"].alias("crm_id_a"),
            version_a["customer_key"].alias("customer_key_a"),
            version_b["crm_id"].alias("crm_id_b"),
            version_b["customer_key"].alias("customer_key_b"),
            "overlap_from",
            F.least("starting.tier_valid_to", "running.tier_valid_to").alias(
                "overlap_to"
            ),
        )
    )


def order_failure_reasons(calendar: Calendar) -> Column:
    """Return an array column naming the revenue validation rules that a staged order violates."""
    gross, discount, net = map(
        to_cents, ("gross_amount", "discount_amount", "net_amount")
    )
    rules = {
        "missing_email": F.coalesce(F.col("customer_email") == "", F.lit(True)),
        "bad_timestamp": F.col("order_timestamp").isNull(),
        "outside_calendar": ~calendar.holds(utc_date("order_timestamp")),
        "missing_amount": gross.isNull() | discount.isNull() | net.isNull(),
        "net_mismatch": is_sale() & (gross - discount != net),
        "wrong_sign": F.when(is_sale(), net < 0).otherwise(net > 0),
    }
    return F.array_compact(
        F.array(*[F.when(failed, reason) for reason, failed in rules.items()])
    )


@job
def dq_order_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split staged orders into accepted and quarantine tables, and return each rule violation."""
    star = open_star(spark, source_dir)
    orders = prevent_filter_pushdown(
        star.stg_orders, "customer_email", "order_timestamp"
    )
    checked_orders = orders.withColumn("reasons", order_failure_reasons(star.calendar))
    valid_orders = checked_orders.filter(F.size("reasons") == 0).drop("reasons")
    invalid_orders = checked_orders.filter(F.size("reasons") > 0)
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        accepted, quarantined = run_in_parallel(
            spark,
            lambda: transaction.replace("staging.accepted_orders", valid_orders),
            lambda: transaction.replace("quarantine.orders", invalid_orders),
        )
        counts = count_rows(
            {"staged": star.stg_orders, "accepted": accepted, "held": quarantined}
        )
        if counts["accepted"] + counts["held"] != counts["staged"]:
            raise checks.DataQualityError(f"orders were lost or doubled: {counts}")
    return quarantined.select(
        "order_id", F.explode("reasons").alias("reason"), "net_amount"
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))

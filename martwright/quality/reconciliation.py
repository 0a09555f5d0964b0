"""Jobs that reconcile revenue across warehouse layers and break down any discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.cleaning import parse_timestamp
from martwright.functions.money import from_cents, to_cents, total_amount, total_cents
from martwright.functions.times import utc_month
from martwright.models import staging
from martwright.models.orders import is_sale
from martwright.models.star import open_star
from martwright.operators.frames import join_null_safe, literal_frame, union_all
from martwright.quality.checks import TOLERANCE_CENTS, compare_totals
from martwright.registry import job


@job
def dq_totals_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each aggregate table's total revenue with the order fact table's."""
    star = open_star(spark, source_dir)
    star.keep("wide_fact")
    aggregates = {
        "agg_revenue_daily": star.agg_revenue_daily.select("net_revenue"),
        "agg_customer_lifetime": star.agg_customer_lifetime.select(
            "lifetime_net_revenue"
        ),
    }
    return compare_totals(aggregates, star.sales)


@job
def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders with no matching customer version, by month and cause."""
    star = open_star(spark, source_dir)
    orphans = (
        star.fct_orders.filter(F.col("customer_key").isNull())
        .groupBy(
            F.col("customer_email").alias("email"),
            utc_month("order_timestamp").alias("month_start"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~is_sale()).alias("refunds"),
            total_cents("net_amount", where=is_sale()).alias("cents"),
        )
    )
    member_emails = star.members.select(
        "email", F.lit(True).alias("has_tiers")
    ).distinct()
    cause = (
        F.when(F.col("email").isNull(), "no_email")
        .when(F.col("has_tiers").isNull(), "no_tier_history")
        .when(F.col("month_start").isNull(), "no_timestamp")
        .otherwise("before_first_tier")
    )
    return (
        orphans.join(member_emails, "email", "left")
        .groupBy("month_start", cause.alias("cause"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("refunds").alias("refund_count"),
            F.count("email").alias("email_count"),
            from_cents(F.sum("cents")).alias("net_revenue"),
        )
    )


@job
def recon_lifetime_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the lifetime revenue gap when sales are attributed by each of three join keys.

    The surrogate key misses earlier tier periods, and the natural key still misses orphan orders.
    Email covers both, but double-counts sales when CRM records share an email.
    """
    star = open_star(spark, source_dir)
    star.keep("members")
    join_keys = {
        "surrogate_key": F.col("customer_key"),
        "natural_key": F.coalesce("crm_id", "customer_key"),
        "email": F.col("email"),
    }
    key_entries = F.explode(
        F.map_from_arrays(F.lit(list(join_keys)), F.array(*join_keys.values()))
    )
    sales = star.wide_sales.withColumnRenamed("customer_email", "email").select(
        key_entries.alias("method", "key"), "net_amount", "is_guest"
    )
    members = star.members.filter("is_current").select(
        key_entries.alias("method", "key"), F.lit(True).alias("is_member")
    )
    # Guests are inferred from orders: a key with any guest orders counts as one guest customer.
    guests = F.least(F.count_if("is_guest"), F.lit(1))
    all_methods = literal_frame(
        spark, [(method,) for method in join_keys], "method string"
    )
    totals = (
        union_all([sales, members, all_methods])
        .groupBy("method", "key")
        .agg(
            total_cents("net_amount").alias("cents"),
            (F.count_if(F.col("is_member") & F.col("key").isNotNull()) + guests).alias(
                "customers"
            ),
        )
        .groupBy("method")
        .agg(
            F.sum(F.col("cents") * F.col("customers")).alias("credited"),
            F.sum("cents").alias("sold"),
        )
    )
    gap = F.col("sold") - F.col("credited")
    return totals.select(
        "method",
        from_cents("credited").alias("lifetime_total"),
        from_cents("sold").alias("fact_total"),
        from_cents(gap).alias("gap"),
        (F.abs(gap) <= TOLERANCE_CENTS).alias("passed"),
    )


@job
def recon_gap_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down revenue for members with orphan sales or sales linked to historical versions."""
    star = open_star(spark, source_dir)
    key = F.col("customer_key")
    sales = star.sales.groupBy(F.col("customer_email").alias("email"), key).agg(
        F.count("*").alias("orders"), total_amount("net_amount").alias("revenue")
    )
    # Add one null key per member so the null-safe join also matches orphan orders by email.
    join_keys = F.when(F.col("is_current"), F.array(key, F.lit(None))).otherwise(
        F.array(key)
    )
    versions = star.members.withColumn("customer_key", F.explode(join_keys))
    is_current_version = F.col("is_current") & key.isNotNull()
    return (
        join_null_safe(versions, sales, ["email", "customer_key"], "left")
        .filter(F.col("email").isNotNull())
        .groupBy("crm_id")
        .agg(
            F.count(key).alias("version_count"),
            total_amount("revenue", where=is_current_version).alias("current_revenue"),
            total_amount("revenue", where=~F.col("is_current")).alias("older_revenue"),
            total_amount("revenue", where=key.isNull()).alias("orphan_revenue"),
            F.sum(F.when(~is_current_version, F.col("orders"))).alias("missed_orders"),
        )
        .filter("missed_orders > 0")
    )


@job
def recon_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a monthly revenue bridge from raw order amounts to reported revenue.

    Expected: raw - dropped test orders - refunds + duplicate fact rows = reported.
    Each term is computed independently, so a month that does not reconcile indicates a real error.
    """
    star = open_star(spark, source_dir)
    cents = to_cents("net_amount")
    is_staged = F.coalesce(F.expr(staging.ORDERS.keep), F.lit(False))
    raw = star.raw("raw_orders").select(
        utc_month(F.expr(parse_timestamp("order_timestamp"))).alias("month_start"),
        cents.alias("raw_total"),
        F.when(~is_staged, cents).alias("dropped_total"),
        F.when(~is_sale(), cents).alias("refund_total"),
    )
    reported = (
        star.sales.groupBy(
            "order_id", utc_month("order_timestamp").alias("month_start")
        )
        .agg(
            (F.max(cents) * (F.count("*") - 1)).alias("repeated_total"),
            F.sum(cents).alias("reported_total"),
        )
        .drop("order_id")
    )
    terms = union_all([raw, reported])
    return terms.groupBy("month_start").agg(
        *[
            from_cents(F.zeroifnull(F.sum(term))).alias(term)
            for term in terms.columns[1:]
        ]
    )

"""Customer identities across CRM, order and clickstream data, linked by normalized email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.cleaning import normalize_email
from martwright.functions.money import total_amount
from martwright.models import staging
from martwright.models.orders import is_sale
from martwright.models.star import open_star
from martwright.operators.frames import union_all
from martwright.registry import job
from martwright.web.sessions import build_browser_sessions


@job
def identity_source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count identities and their raw email variants for each combination of sources."""
    read_raw = open_star(spark, source_dir).raw
    source_emails = {
        "in_crm": read_raw("raw_customers").select("email"),
        "in_orders": read_raw("raw_orders")
        .filter(staging.ORDERS.keep)
        .select("customer_email"),
        "in_web": read_raw("raw_web_events").select("customer_email"),
    }
    email_variants = (
        union_all(
            emails.toDF("spelling").withColumn("source", F.lit(flag))
            for flag, emails in source_emails.items()
        )
        .groupBy("spelling")
        .agg(*[F.max(F.col("source") == flag).alias(flag) for flag in source_emails])
    )
    identities = (
        email_variants.groupBy(F.expr(normalize_email("spelling")).alias("email"))
        .agg(
            F.count("*").alias("spellings"),
            *[F.max(flag).alias(flag) for flag in source_emails]
        )
        .filter(F.col("email") != "")
    )
    return identities.groupBy(*source_emails).agg(
        F.count("*").alias("identity_count"),
        F.sum("spellings").alias("spelling_count"),
        F.count_if(F.col("spellings") > 1).alias("multi_spelling_count"),
    )


@job
def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one customer profile per email from CRM, order and clickstream data."""
    star = open_star(spark, source_dir)
    email = F.col("customer_email").alias("email")
    crm_stats = (
        star.stg_customers.join(
            star.tier_periods.filter("is_current"), "crm_id", "left"
        )
        .groupBy("email")
        .agg(
            F.count("*").alias("crm_record_count"),
            F.min("crm_id").alias("crm_id"),
            F.min_by("tier", "crm_id").alias("current_tier"),
        )
    )
    order_stats = star.stg_orders.groupBy(email).agg(
        F.count_if(is_sale()).alias("order_count"),
        total_amount("net_amount", where=is_sale()).alias("net_revenue"),
        F.max(F.when(is_sale(), F.col("order_timestamp"))).alias("last_order_at"),
    )
    session_stats = (
        build_browser_sessions(star.stg_web_events)
        .groupBy(email)
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("anonymous_id").alias("device_count"),
            F.max("session_end").alias("last_seen_at"),
        )
    )
    # Include users who logged in but have no session attributed to them.
    logins = star.stg_web_events.select(email).distinct()

    # Each input has one row per email, so max() just takes the value from the input with that column.
    combined = union_all([crm_stats, order_stats, session_stats, logins]).filter(
        F.col("email") != ""
    )
    return (
        combined.groupBy("email")
        .agg(
            *[
                F.max(column).alias(column)
                for column in combined.columns
                if column != "email"
            ]
        )
        .fillna(0)
    )

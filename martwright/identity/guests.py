"""Identify guest buyers with no CRM record and match likely email typos to existing customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import total_amount
from martwright.functions.times import utc_date
from martwright.models.orders import is_sale
from martwright.models.star import open_star
from martwright.operators.frames import union_all
from martwright.operators.typos import find_single_edit_pairs
from martwright.registry import job
from martwright.storage.scratch import materialize


def aggregate_guest_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate staged orders for each email that has no staged CRM record."""
    combined = union_all(
        [orders.withColumnRenamed("customer_email", "email"), customers]
    )
    sold_at = F.when(is_sale(), F.col("order_timestamp"))
    return (
        combined.groupBy("email")
        .agg(
            F.count("crm_id").alias("records"),
            F.count_if(is_sale()).alias("order_count"),
            F.count_if(~is_sale()).alias("refund_count"),
            total_amount("net_amount", where=is_sale()).alias("net_revenue"),
            utc_date(F.min(sold_at)).alias("first_order_date"),
            utc_date(F.max(sold_at)).alias("last_order_date"),
        )
        .filter("records = 0 AND email IS NOT NULL")
        .drop("records")
    )


@job
def guest_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List buyers with no CRM record and their order totals, for sign-up invitations."""
    star = open_star(spark, source_dir)
    return aggregate_guest_orders(star.stg_orders, star.stg_customers)


@job
def guest_typo_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """List merge candidates: guests and CRM records whose emails have an edit distance of one."""
    star = open_star(spark, source_dir)
    guests = materialize(
        aggregate_guest_orders(star.stg_orders, star.stg_customers)
        .filter(F.col("email") != "")
        .selectExpr("email AS guest_email", "order_count + refund_count AS order_count")
    )
    customers = star.stg_customers.select("crm_id", F.col("email").alias("crm_email"))
    pairs = find_single_edit_pairs(
        guests.select("guest_email"), customers.select("crm_email").distinct()
    )
    matches = materialize(pairs.join(customers, "crm_email"))
    candidate_counts = matches.groupBy("guest_email").agg(
        F.count("*").alias("candidate_count")
    )
    return matches.join(
        guests.join(candidate_counts, "guest_email"), "guest_email"
    ).select("guest_email", "crm_id", "crm_email", "order_count", "candidate_count")

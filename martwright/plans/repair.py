"""Two strategies for handling orphan orders, the fact rows with no matching customer version.

Both publish separate tables alongside the standard dimension and fact tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.times import utc_date
from martwright.models import customers
from martwright.models.orders import FACT_COLUMNS, build_wide_fact
from martwright.models.star import open_star
from martwright.operators.frames import literal_frame, union_all
from martwright.quality import checks
from martwright.registry import job
from martwright.storage.warehouse import Warehouse

UNKNOWN_KEY = "unknown"


def extend_first_versions(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Backdate each member's first version to their first staged order, if that is earlier.

    Surrogate keys are unchanged, so existing fact references remain valid. The original start date
    is preserved as ``recorded_valid_from``.
    """
    first_orders = orders.groupBy(F.col("customer_email").alias("email")).agg(
        utc_date(F.min("order_timestamp")).alias("first_order_date")
    )
    start = F.col("tier_valid_from")
    new_start = F.when(F.col("is_first"), F.least(start, "first_order_date")).otherwise(
        start
    )
    return (
        members.withColumn(
            "is_first", start == F.min(start).over(Window.partitionBy("crm_id"))
        )
        .join(first_orders, "email", "left")
        .withColumns({"tier_valid_from": new_start, "recorded_valid_from": start})
        .select(*members.columns, "recorded_valid_from")
    )


@job
def fct_orders_repaired(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backdate each member's first tier period so that earlier orders join to it.

    Orders that still match no customer version are written to ``audit.unmatched_orders``.
    """
    star = open_star(spark, source_dir)
    dimension = customers.build_customer_dimension(
        extend_first_versions(star.members, star.stg_orders),
        customers.find_guest_emails(star.stg_orders, star.stg_customers),
    )
    dim_cols = ("is_guest", "tier", "tier_valid_from")
    is_repaired = F.coalesce(
        F.col("order_date") < F.col("recorded_valid_from"), F.lit(False)
    )
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        dimension = transaction.replace("marts.dim_customer_repaired", dimension)
        email_lookup = customers.address_book(
            star.stg_customers, dimension.filter("NOT is_guest")
        )
        fact = build_wide_fact(
            star.stg_orders, email_lookup, star.calendar, "recorded_valid_from"
        )
        fact = fact.select(
            *FACT_COLUMNS, "crm_id", *dim_cols, is_repaired.alias("is_repaired")
        )
        fact = transaction.replace("marts.fct_orders_repaired", fact)
        transaction.replace(
            "audit.unmatched_orders", checks.not_null(fact, "customer_key")
        )
    return fact.select(
        "order_id", "crm_id", "customer_key", *dim_cols, "net_amount", "is_repaired"
    )


@job
def fct_orders_sentinel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map orphan orders to an "unknown customer" sentinel row so inner joins drop no revenue."""
    star = open_star(spark, source_dir)
    unknown_customer = literal_frame(
        spark,
        [(UNKNOWN_KEY, False, False)],
        "customer_key string, is_current boolean, is_guest boolean",
    )
    dimension = union_all([star.dim_customer, unknown_customer])
    fact = star.fct_orders.fillna(UNKNOWN_KEY, ["customer_key"])
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        stored_dimension, stored_fact = run_in_parallel(
            spark,
            lambda: transaction.replace("marts.dim_customer_sentinel", dimension),
            lambda: transaction.replace("marts.fct_orders_sentinel", fact),
        )
        checks.assert_tests_pass(
            key_not_null=checks.not_null(stored_fact, "customer_key"),
            key_in_dimension=checks.relationship(
                stored_fact, stored_dimension, "customer_key"
            ),
            dimension_key_unique=checks.unique(stored_dimension, "customer_key"),
        )
    return stored_fact

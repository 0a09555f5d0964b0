"""Entry points for jobs that apply CDC feeds.

These jobs can share a warehouse with each other and with full builds: each batch refreshes every
mart in the warehouse, regardless of which job applies it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.incremental.sources import CUSTOMERS, ORDERS, TIERS
from martwright.incremental.upkeep import IncrementalUpdater
from martwright.models import staging
from martwright.models.star import CORE_MARTS
from martwright.operators.skew import look_up
from martwright.plans.marts import (
    AGG_REVENUE_DAILY,
    DIM_CUSTOMER,
    FCT_ORDERS,
    AGG_CUSTOMER_LIFETIME,
)
from martwright.registry import job
from martwright.storage.buckets import Wanted
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Snapshot, Warehouse

# Number of runs over which the incremental marts process a backlog of changes.
RUNS = 2


@job
def cdc_apply_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the CDC stream of inserts, updates and deletes to the raw orders table."""
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalUpdater(warehouse, source_dir, [ORDERS]).follow_feeds()
    return warehouse.read(ORDERS.stored_name)


@job
def cdc_apply_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the CRM's CDC feed into the raw customers table."""
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalUpdater(warehouse, source_dir, [CUSTOMERS]).merge_feeds()
    return warehouse.read(CUSTOMERS.stored_name)


@job
def cdc_apply_tier_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the tier history, keyed by customer and date."""
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalUpdater(warehouse, source_dir, [TIERS]).merge_feeds()
    return warehouse.read(TIERS.stored_name).withColumn(
        "valid_from", F.to_date("valid_from")
    )


@job
def fct_orders_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the order fact table from the order feed, resolving keys only for changed orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalUpdater(warehouse, source_dir, [ORDERS], ["fct_orders"]).follow_feeds(
        RUNS
    )
    return warehouse.read(FCT_ORDERS)


@job
def agg_customer_lifetime_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update lifetime aggregates from the order feed, recomputing only affected customers."""
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalUpdater(
        warehouse, source_dir, [ORDERS], ["agg_customer_lifetime"]
    ).follow_feeds(RUNS)
    return warehouse.read(AGG_CUSTOMER_LIFETIME)


@job
def dim_customer_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the customer dimension from the CRM and tier feeds and tag each row's merge action."""
    warehouse = Warehouse(spark, warehouse_dir)
    updater = IncrementalUpdater(
        warehouse, source_dir, [CUSTOMERS, TIERS], ["dim_customer"]
    )
    updater.follow_feeds(RUNS)

    new_dim = warehouse.read(DIM_CUSTOMER)
    row = F.struct(*new_dim.columns)
    old_dim = (
        updater.initial_tables()
        .read(DIM_CUSTOMER)
        .select("customer_key", row.alias("old"))
    )
    merge_action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == row, "unchanged")
        .otherwise("updated")
    )
    joined = new_dim.join(old_dim.hint("merge"), "customer_key", "left")
    return joined.withColumn("merge_action", merge_action).drop("old")


@job
def late_dim_rekey(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rekey facts after late-arriving or deleted tier records and return the rekeyed orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    updater = IncrementalUpdater(warehouse, source_dir, [TIERS], CORE_MARTS)
    updater.merge_feeds()
    crm_ids = Wanted.of(warehouse.read(TIERS.log_name), "crm_id")
    customers = staging.CUSTOMERS.apply(
        crm_ids.rows_in(warehouse, CUSTOMERS.stored_name, "crm_id")
    )
    emails = Wanted.of(materialize(customers.select("email")), "email")

    def get_order_customer_keys(snapshot: Snapshot, alias: str) -> DataFrame:
        versions = crm_ids.narrow(
            emails.rows_in(snapshot, DIM_CUSTOMER, "email"), "crm_id"
        )
        versions = materialize(versions.select("customer_key", "crm_id", "tier"))
        facts = emails.rows_in(snapshot, FCT_ORDERS, "customer_email")
        return (
            look_up(facts, versions, "customer_key", spread_by=F.hash("order_id"))
            .filter(F.col("crm_id").isNotNull())
            .select("order_id", "crm_id", F.struct("customer_key", "tier").alias(alias))
        )

    return (
        get_order_customer_keys(updater.initial_tables(), "old")
        .join(get_order_customer_keys(warehouse, "new"), ["order_id", "crm_id"], "full")
        .filter("old.customer_key IS DISTINCT FROM new.customer_key")
        .selectExpr(
            "order_id",
            "crm_id",
            "old.customer_key AS old_customer_key",
            "new.customer_key AS new_customer_key",
            "old.tier AS old_tier",
            "new.tier AS new_tier",
        )
    )


@job
def stream_cdc_revenue_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all three CDC feeds through the source, dimension and fact tables into daily revenue.

    A batch is committed only if the daily revenue total still reconciles with the fact table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalUpdater(
        warehouse, source_dir, [ORDERS, CUSTOMERS, TIERS], ["agg_revenue_daily"]
    ).follow_feeds()
    return warehouse.read(AGG_REVENUE_DAILY)

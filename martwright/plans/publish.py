"""Jobs that each build and publish a single model directly from the raw tables.

Raw tables are read from the warehouse if it has loaded them or ingests their feeds, and from the
source otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_in_parallel
from martwright.models import aggregates, staging
from martwright.models.orders import prepare_fact_for_write
from martwright.models.staging import StagingModel
from martwright.models.star import open_star, published_name, star_for_build
from martwright.plans.marts import store_rows
from martwright.quality import checks, suite
from martwright.registry import job
from martwright.sources.raw import import_sources, valid_rows_relation
from martwright.storage.scratch import workspace
from martwright.storage.warehouse import Transaction, Warehouse


def define_staging_view(transaction: Transaction, model: StagingModel) -> None:
    """Publish a staging model as a view over its raw table."""
    query = model.sql(valid_rows_relation(transaction, model.source))
    transaction.define_view(published_name(model.name), query)


@job
def stg_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the CRM staging view, with normalized emails and parsed sign-up dates."""
    return _publish_staging(
        Warehouse(spark, warehouse_dir), source_dir, staging.CUSTOMERS
    )


@job
def stg_tier_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the tier history staging view, with trimmed customer IDs and parsed start dates."""
    return _publish_staging(
        Warehouse(spark, warehouse_dir), source_dir, staging.TIER_HISTORY
    )


@job
def stg_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of non-test orders, with normalized emails and parsed timestamps."""
    return _publish_staging(Warehouse(spark, warehouse_dir), source_dir, staging.ORDERS)


@job
def stg_web_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the clickstream view, with normalized (nullable) emails and parsed timestamps."""
    return _publish_staging(
        Warehouse(spark, warehouse_dir), source_dir, staging.WEB_EVENTS
    )


@job
def tier_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's SCD Type 2 tier periods, with inclusive end date and current flag."""
    return open_star(spark, source_dir).tier_periods


@job
def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension: one row per member and tier period, and one per guest."""
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        dimension = star_for_build(transaction, source_dir).dim_customer
        return store_rows(transaction, "dim_customer", dimension)


@job
def fct_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the order fact table, with a date key and the customer key as of the order date."""
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        fact = prepare_fact_for_write(
            star_for_build(transaction, source_dir).fct_orders
        )
        return store_rows(transaction, "fct_orders", fact)


@job
def agg_revenue_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily revenue by acquisition channel and region if it reconciles with the fact."""
    columns = (*aggregates.DAILY_GRAIN, "customer_key", "net_amount", "status")
    with workspace(spark) as persist, Warehouse(
        spark, warehouse_dir
    ).transaction() as transaction:
        sales = persist(
            star_for_build(transaction, source_dir).wide_sales.select(*columns)
        )
        daily = store_rows(
            transaction, "agg_revenue_daily", aggregates.build_daily_revenue(sales)
        )
        checks.assert_tests_pass(**suite.daily_total_test(daily, sales))
    return daily


@job
def agg_customer_lifetime(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each current customer's lifetime orders and revenue if the primary key tests pass.

    Orders with no email and emails shared by multiple CRM records make the total differ from the
    fact table's. This is a source data issue, so it is recorded in ``audit.lifetime_total`` and
    does not block publishing.
    """
    with workspace(spark) as persist, Warehouse(
        spark, warehouse_dir
    ).transaction() as transaction:
        star = star_for_build(transaction, source_dir)
        star.keep("members")
        buyers = persist(aggregates.aggregate_buyer_totals(star.wide_fact))
        lifetime = aggregates.build_lifetime_from_totals(
            star.members, buyers, star.settings.today
        )
        lifetime = store_rows(transaction, "agg_customer_lifetime", lifetime)
        totals = {"agg_customer_lifetime": lifetime.select("lifetime_net_revenue")}
        comparison = checks.compare_totals(
            totals, buyers.selectExpr("revenue AS net_amount")
        )
        run_in_parallel(
            spark,
            lambda: checks.assert_tests_pass(**suite.lifetime_key_tests(lifetime)),
            lambda: transaction.replace("audit.lifetime_total", comparison),
        )
    return lifetime


def _publish_staging(
    warehouse: Warehouse, source_dir: str, model: StagingModel
) -> DataFrame:
    with warehouse.transaction() as transaction:
        import_sources(transaction, source_dir, [model.source])
        define_staging_view(transaction, model)
    return warehouse.spark.table(published_name(model.name))

"""The six data quality tests run on every warehouse build."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_in_parallel
from martwright.models.domains import TIERS
from martwright.models.orders import is_sale
from martwright.models.star import AGGREGATES, StarSchema, open_star
from martwright.operators.frames import count_rows, literal_frame
from martwright.quality import checks
from martwright.registry import job
from martwright.storage.warehouse import Transaction, Warehouse

RESULTS_TABLE = "audit.test_results"

MART_TESTS = (
    "lifetime_key_unique",
    "lifetime_key_not_null",
    "daily_revenue_matches",
    "lifetime_revenue_matches",
)


def staging_tests(star: StarSchema) -> dict[str, DataFrame]:
    """Return the failing rows for each test on the tier history, the source of all tier periods."""
    tier_history = star.stg_tier_history
    return {
        "tier_unique_combination": checks.unique_combination(
            tier_history, "crm_id", "valid_from"
        ),
        "tier_accepted_values": checks.accepted_values(tier_history, "tier", TIERS),
    }


def lifetime_key_tests(lifetime: DataFrame) -> dict[str, DataFrame]:
    """Return the failing rows for each primary key test on the customer lifetime table."""
    return {
        "lifetime_key_unique": checks.unique(lifetime, "customer_key"),
        "lifetime_key_not_null": checks.not_null(lifetime, "customer_key"),
    }


def daily_total_test(daily: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Reconcile total daily revenue with the fact table and return the failing row, if any."""
    amounts = daily.select("net_revenue")
    failures = checks.totals_match("agg_revenue_daily", amounts, fact.filter(is_sale()))
    return {"daily_revenue_matches": failures}


def aggregate_tests(star: StarSchema, model: str) -> dict[str, DataFrame]:
    """Return the failing rows for each test on the given aggregate table."""
    if model == "agg_revenue_daily":
        return daily_total_test(star.agg_revenue_daily, star.fct_orders)
    lifetime = star.agg_customer_lifetime
    mismatch = checks.totals_match(
        model, lifetime.select("lifetime_net_revenue"), star.sales
    )
    return lifetime_key_tests(lifetime) | {"lifetime_revenue_matches": mismatch}


def run_tests(transaction: Transaction, tests: dict[str, DataFrame]) -> dict[str, int]:
    """Write each test's failing rows to ``audit.<test>`` and return the failure counts."""
    audit_dfs = run_in_parallel(
        transaction.spark,
        *[
            partial(transaction.replace, f"audit.{name}", df)
            for name, df in tests.items()
        ],
    )
    return count_rows(dict(zip(tests, audit_dfs)))


def store_results(
    transaction: Transaction, failure_counts: dict[str, int]
) -> DataFrame:
    """Write and return the results table, with one row per executed test."""
    rows = [(name, count, count == 0) for name, count in failure_counts.items()]
    schema = "test_name string, failures bigint, passed boolean"
    return transaction.replace(
        RESULTS_TABLE, literal_frame(transaction.spark, rows, schema)
    )


@job
def run_warehouse_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all six warehouse tests, store their failing rows and return the failure counts."""
    star = open_star(spark, source_dir)

    def run_aggregate_tests(transaction: Transaction) -> dict[str, int]:
        star.keep("members", "wide_fact", "agg_customer_lifetime")
        daily_tests, lifetime_tests = (
            aggregate_tests(star, model) for model in AGGREGATES
        )
        return run_tests(transaction, daily_tests | lifetime_tests)

    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        staging_failures, mart_failures = run_in_parallel(
            spark,
            lambda: run_tests(transaction, staging_tests(star)),
            lambda: run_aggregate_tests(transaction),
        )
        return store_results(transaction, staging_failures | mart_failures)

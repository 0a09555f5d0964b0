"""End-to-end build tests: published tables, data quality gates and state after a failed build."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.incremental.jobs import fct_orders_incremental
from martwright.plans import build, publish
from martwright.quality.checks import DataQualityError
from martwright.registry import all_jobs
from tests.expected import assert_matches_expected
from tests.shop import at, change, customer, order, rows, tier, write_sources

VALID_SOURCES = {
    "raw_customers": [customer("C1", "ann@example.com")],
    "raw_tier_history": [tier("C1", "Bronze", "2025-01-01")],
    "raw_orders": [order("O1", "ann@example.com")],
}
INVALID_SOURCES = VALID_SOURCES | {
    "raw_tier_history": [
        *[tier("C1", name, "2025-01-01") for name in ("Bronze", "Silver", "Silver")],
        tier("C1", "gold", "2025-02-01"),
    ],
    "raw_orders": [order("O1", "ann@example.com"), order("O2", "ann@example.com")],
    "cdc_orders": [change(1, "insert", order("O3", "ann@example.com"))],
}


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory) -> str:
    """Build all models from the edge-case dataset and return the warehouse path."""
    warehouse_path = str(tmp_path_factory.mktemp("built"))
    build.build_warehouse(spark, awkward, warehouse_path)
    return warehouse_path


@pytest.mark.parametrize(
    "name", ["dash_revenue_trend", "dq_totals_match", "orphan_orders"]
)
def test_reports_from_stored_marts_match_expected(spark, awkward, built, name):
    assert_matches_expected(all_jobs()[name](spark, built), name, awkward)


def test_stored_fact_joins_to_customers_under_any_query_plan(
    spark, awkward, built, any_plan
):
    name = "revenue_by_tier_at_order"
    assert_matches_expected(all_jobs()[name](spark, built), name, awkward)


def test_invalid_tier_history_blocks_marts_until_build_is_resumed(
    spark, tmp_path, warehouse_dir
):
    valid_source = write_sources(tmp_path / "sound", **VALID_SOURCES)
    status_df = build.build_warehouse_gated(spark, valid_source, warehouse_dir)
    assert rows(status_df.groupBy("status").count()) == [("built", 9), ("passed", 6)]

    invalid_source = write_sources(tmp_path / "faulty", **INVALID_SOURCES)
    status_df = build.build_warehouse_gated(spark, invalid_source, warehouse_dir)
    assert rows(status_df.groupBy("status").count()) == [
        ("built", 5),
        ("failed", 2),
        ("skipped", 8),
    ]
    assert rows(spark.table("marts.fct_orders"), "order_id") == [("O1",)]
    assert rows(spark.table("audit.tier_accepted_values")) == [("gold", 1)]
    dim_date_files = spark.table("marts.dim_date").inputFiles()

    status_df = build.build_warehouse_resume(spark, invalid_source, warehouse_dir)
    assert rows(status_df.groupBy("status").count()) == [
        ("built", 5),
        ("kept", 4),
        ("passed", 6),
    ]
    assert rows(spark.table("marts.fct_orders"), "order_id") == [("O1",), ("O2",)]
    assert rows(spark.table("staging.stg_tier_history"), "tier") == [("Silver",)]
    assert rows(spark.table("quarantine.tier_history"), "tier", "reason") == [
        ("Bronze", "repeated_day"),
        ("Silver", "repeated_day"),
        ("gold", "unknown_tier"),
    ]
    assert spark.table("marts.dim_date").inputFiles() == dim_date_files

    # Later orders must not reference an SCD2 version derived only from a quarantined row.
    fact_df = fct_orders_incremental(spark, invalid_source, warehouse_dir)
    assert rows(fact_df.groupBy("customer_key").count(), "count") == [(3,)]


def test_duplicate_email_fails_lifetime_total_audit(spark, tmp_path):
    duplicates = {
        "raw_customers": [
            customer("C1", "ann@example.com"),
            customer("C2", " ANN@example.com"),
        ],
        "raw_tier_history": [
            tier(crm_id, "Bronze", "2025-01-01") for crm_id in ("C1", "C2")
        ],
    }
    publish.agg_customer_lifetime(
        spark, write_sources(tmp_path, **VALID_SOURCES | duplicates)
    )
    # The order fans out to one fact row per customer record, and each record sums both rows.
    audit_rows = rows(spark.table("audit.lifetime_total"))
    assert audit_rows == [("agg_customer_lifetime", 40.0, 20.0, 20.0, False)]

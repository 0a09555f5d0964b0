"""Test the star schema against hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from martwright.models.customers import find_guest_emails
from martwright.models.star import open_star
from martwright.plans.repair import fct_orders_repaired, fct_orders_sentinel
from martwright.quality.reconciliation import recon_lifetime_keys
from tests.shop import customer, order, rows, tier, write_sources


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write the source tables. Amounts are powers of two, so each total identifies its orders."""
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[
            customer("C1", " Ann@Example.com"),
            customer("C2", "idle@example.com", "South"),
            customer("C3", "untiered@example.com"),
        ],
        raw_tier_history=[
            tier("C1", "Gold", "2025-03-01"),
            tier(" C1 ", "Bronze", "2025-01-01"),
            tier("C2", "Bronze", "2025-01-01"),
        ],
        raw_orders=[
            order("early", "ann@example.com", "2024-12-31T23:59:59", 1.0),
            order("last_bronze", "ANN@example.com", "2025-03-01T01:00:00+02:00", 2.0),
            order("first_gold", "ann@example.com", "2025-03-01T00:00:00", 4.0),
            order("off_calendar", "ann@example.com", "2026-12-31T00:00:00", 8.0),
            order("guest", "guest@example.com", "2025-03-01T09:00:00", 16.0),
            order(
                "refund",
                "untiered@example.com",
                "2025-03-01T09:00:00",
                -32.0,
                "refunded",
            ),
            order("test", "tester@example.com", "2025-03-01T09:00:00", 64.0, "test"),
        ],
    )


def test_dim_customer_has_one_version_per_member_period_and_per_guest(spark, shop):
    columns = (
        "email",
        "tier",
        "tier_valid_from",
        "tier_valid_to",
        "is_current",
        "is_guest",
    )
    assert rows(open_star(spark, shop).dim_customer, *columns) == [
        (
            "ann@example.com",
            "Bronze",
            date(2025, 1, 1),
            date(2025, 2, 28),
            False,
            False,
        ),
        ("ann@example.com", "Gold", date(2025, 3, 1), None, True, False),
        ("guest@example.com", None, None, None, True, True),
        ("idle@example.com", "Bronze", date(2025, 1, 1), None, True, False),
    ]


def test_orders_join_to_version_valid_on_utc_date_including_open_ended(spark, shop):
    assert rows(
        open_star(spark, shop).wide_fact, "order_id", "tier", "is_guest", "date_key"
    ) == [
        ("early", None, None, 20241231),
        ("first_gold", "Gold", False, 20250301),
        ("guest", None, True, 20250301),
        ("last_bronze", "Bronze", False, 20250228),
        ("off_calendar", "Gold", False, None),
        ("refund", None, None, 20250301),
    ]


def test_daily_revenue_includes_orphans_and_guests_but_excludes_refunds(spark, shop):
    assert rows(open_star(spark, shop).agg_revenue_daily) == [
        (date(2024, 12, 31), None, None, 1.0, 1, 0),
        (date(2025, 2, 28), "search", "North", 2.0, 1, 1),
        (date(2025, 3, 1), "search", "North", 4.0, 1, 1),
        (date(2025, 3, 1), None, None, 16.0, 1, 1),
        (None, "search", "North", 8.0, 1, 1),
    ]


def test_lifetime_revenue_includes_all_periods_and_orders_before_first_tier(
    spark, shop
):
    columns = (
        "crm_id",
        "days_since_last_order",
        "lifetime_net_revenue",
        "average_order_value",
    )
    assert rows(open_star(spark, shop).agg_customer_lifetime, *columns) == [
        ("C1", -213, 15.0, 3.75),
        ("C2", None, 0.0, None),
        (None, 457, 16.0, 16.0),
    ]


def test_lifetime_revenue_reconciles_only_by_email(spark, shop):
    assert rows(recon_lifetime_keys(spark, shop), "method", "gap", "passed") == [
        ("email", 0.0, True),
        ("natural_key", 1.0, False),
        ("surrogate_key", 3.0, False),
    ]


def test_guest_detection_ignores_null_emails(spark):
    orders_df = spark.createDataFrame(
        [("a",), ("b",), (None,)], "customer_email string"
    )
    customers_df = spark.createDataFrame([("a",), (None,)], "email string")
    assert rows(find_guest_emails(orders_df, customers_df)) == [("b",)]

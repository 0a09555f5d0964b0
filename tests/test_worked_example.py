"""Test reports against hand-computed results on a small synthetic dataset.

Ann is Bronze from 2 January 2025, Gold from the 12th and without a tier from 1 February. Bob has
two records, Silver from the 1st and "gold" from the 20th. Cy has no tier history. Gus is a guest.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.registry import all_jobs
from tests.shop import (
    change,
    customer,
    event,
    sort_nulls_last,
    order,
    rows,
    tier,
    write_sources,
)

ANN, BOB, CY, GUS = (f"{name}@example.com" for name in ("ann", "bob", "cy", "gus"))
FEBRUARY = date(2025, 2, 1)


def january(day: int) -> date:
    return date(2025, 1, day)


def noon(day: int, minutes_and_seconds: str = "00:00") -> str:
    return f"{january(day)}T12:{minutes_and_seconds}"


SOURCE_TABLES = {
    "raw_customers": [
        customer("A", f" {ANN.upper()}"),
        customer("B1", BOB, "South", "social"),
        customer("B2", BOB, "South", "social"),
        customer("C", CY, ""),
    ],
    "raw_tier_history": [
        *[tier("A", "Bronze", "2025-01-02")] * 2,
        tier("A", "Gold", "2025-01-12"),
        tier("A ", None, "2025-01-12"),
        tier("A", None, "2025-02-01"),
        tier("B1", "Silver", "2025-01-01"),
        tier("B2", "gold", "2025-01-20"),
    ],
    "raw_orders": [
        order("early", ANN, noon(1), 1.0),
        order("bronze", ANN, noon(4), 2.0),
        order("gold", ANN, noon(12), 4.0),
        order("too_late", ANN, noon(12, "00:01"), 8.0),
        order("untiered", ANN, "2025-02-01T00:00:00", 30.0),
        order("refund", ANN, noon(13), -4.0, "refunded"),
        order("trial", ANN, noon(13), 1000.0, "test"),
        order("shared", BOB, noon(20), 100.0),
        order("no_entry", CY, noon(20), 200.0, "Shipped"),
        order("guest", GUS, "2025-02-01T01:00:00+02:00", 400.0, discount_amount=1.0),
        order("nameless", None, "soon", None),
    ],
    "raw_web_events": [
        event("E1", "phone", noon(5), "add_to_cart", url="/a?x"),
        event("E2", "phone", noon(5, "01:00"), "page_view", ANN, "/b"),
        *[event("E3", "phone", noon(5, "02:00"), "checkout_complete", url=None)] * 2,
        event("E4", "laptop", noon(4), "page_view", url="/a"),
        event("E5", "laptop", noon(4), "add_to_cart", BOB, "/a#top"),
        event("E6", "laptop", noon(4, "10:00"), "checkout_complete", url="/b"),
        event("E7", "laptop", noon(4, "20:00"), "checkout_start", url=None),
        event("E8", "tablet", noon(4, "50:00"), "Search", BOB, "/a"),
    ],
    "cdc_customers": [
        change(2, "update", customer("A", ANN, full_name="New Name")),
        change(6, "insert", customer("A", ANN)),
        change(4, "delete", {"crm_id": "A"}),
    ],
    "cdc_tier_history": [
        change(1, "insert", tier("A", "Silver", "2024-12-01")),
        change(2, "delete", {"crm_id": "B2", "valid_from": "2025-01-20"}),
        change(3, "update", tier("B1", "Gold", "2025-01-01")),
    ],
    "cdc_orders": [
        *[change(1, "insert", order("trial", ANN))] * 2,
        change(3, "update", order("gold", ANN)),
        change(2, "delete", {"order_id": "gold"}),
    ],
}

# Report name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "order_session_attribution": (
        "order_id IN ('bronze', 'gold', 'too_late', 'refund')",
        "order_id touch_count landing_url",
        [("bronze", 0, None), ("gold", 1, "/a?x"), ("too_late", 0, None)],
    ),
    "web_funnel_daily": (
        "true",
        "*",
        [(january(4), 2, 1, 1, 1, 0), (january(5), 1, 1, 0, 0, 0)],
    ),
    "page_transitions": (
        "true",
        "*",
        [
            ("/a", "/a", 1, 0.25),
            ("/a", "/b", 2, 0.5),
            ("/a", None, 1, 0.25),
            ("/b", None, 2, 1.0),
        ],
    ),
    "cross_device_sessions": (
        "true",
        "customer_email event_count stitched_count device_count converted",
        [(ANN, 3, 2, 1, True), (BOB, 5, 3, 2, True)],
    ),
    "customer_360": (
        "true",
        "email crm_record_count crm_id current_tier order_count net_revenue session_count",
        [
            (ANN, 1, "A", None, 5, 45.0, 1),
            (BOB, 2, "B1", "Silver", 1, 100.0, 2),
            (CY, 1, "C", None, 1, 200.0, 0),
            (GUS, 0, None, None, 1, 400.0, 0),
        ],
    ),
    "revenue_weekly": (
        "year = 2025 AND week_of_year < 3",
        "week_of_year first_day day_count order_count net_revenue weekend_revenue",
        [
            (0, january(1), 4, 2, 3, 2),
            (1, january(5), 7, 0, 0, 0),
            (2, january(12), 7, 2, 12, 12),
        ],
    ),
    "revenue_rolling": (
        "region = 'North' AND date_day IN ('2025-01-10', '2025-01-11', '2025-02-01', '2026-01-01')",
        "net_revenue revenue_7d revenue_28d revenue_ytd",
        [(0, 2, 2, 2), (0, 0, 2, 2), (30, 30, 42, 44), (0, 0, 0, 0)],
    ),
    "revenue_cube": (
        "all_months AND all_channels AND region IS NULL",
        "all_regions order_count net_revenue buyer_count",
        [(True, 10, 845.0, 4), (False, 4, 601.0, 3)],
    ),
    "revenue_by_tier_at_order": (
        "true",
        "*",
        [
            ("guest", None, None, 1, 1, 400.0),
            ("member", "Bronze", None, 1, 1, 2.0),
            ("member", "Gold", None, 2, 1, 12.0),
            ("member", None, None, 1, 1, 30.0),
            ("member", "Silver", "Silver", 1, 1, 100.0),
            ("member", "gold", "gold", 1, 1, 100.0),
            ("unmatched", None, None, 3, 2, 201.0),
        ],
    ),
    "dash_revenue_trend": (
        "true",
        "*",
        [
            (january(1), "search", 14.0, 3, 14 / 3, None, None),
            (FEBRUARY, "search", 30.0, 1, 30.0, 14.0, 30 / 14),
            (january(1), "social", 200.0, 2, 100.0, None, None),
            (january(1), None, 601.0, 3, 601 / 3, None, None),
        ],
    ),
    "dash_tier_distribution": (
        "true",
        "*",
        [
            (False, None, 1, 1, 5, 45.0, 0.25),
            (False, "Silver", 1, 1, 2, 200.0, 0.25),
            (False, "gold", 1, 1, 2, 200.0, 0.25),
            (True, None, 1, 1, 1, 400.0, 0.25),
        ],
    ),
    "cohort_retention": (
        "true",
        "*",
        [
            (january(1), 0, 4, 4, 1.0, 715.0, 715.0),
            (january(1), 1, 4, 1, 0.25, 30.0, 745.0),
        ],
    ),
    "tier_transitions": (
        "true",
        "*",
        [
            ("Bronze", "Gold", "up", 1, 1, 10.0, 10.0),
            ("Gold", None, "unknown", 1, 1, 20.0, 20.0),
        ],
    ),
    "tier_headcount_daily": (
        "date_day IN ('2025-01-31', '2025-02-01') AND (tier IS NULL OR tier = 'Gold')",
        "*",
        [(january(31), "Gold", 1, 0), (FEBRUARY, None, 1, 1)],
    ),
    "orphan_orders": (
        "true",
        "*",
        [
            (january(1), "before_first_tier", 1, 0, 1, 1.0),
            (january(1), "no_tier_history", 1, 0, 1, 200.0),
            (None, "no_email", 1, 0, 0, 0.0),
        ],
    ),
    "recon_gap_by_customer": ("true", "*", [("A", 3, 30.0, 14.0, 1.0, 4)]),
    "recon_revenue_bridge": (
        "true",
        "*",
        [
            (january(1), 1711, 1000, -4, 100, 815),
            (FEBRUARY, 30, 0, 0, 0, 30),
            (None, 0, 0, 0, 0, 0),
        ],
    ),
    "dq_fact_grain": ("true", "*", [("shared", BOB, 2, "B1,B2", 100.0)]),
    "dq_version_overlaps": (
        "true",
        "email crm_id_a crm_id_b overlap_from overlap_to",
        [(BOB, "B1", "B2", january(20), None)],
    ),
    "dq_tier_duplicates": (
        "true",
        "*",
        [("A", january(2), 2, 1, False), ("A", january(12), 2, 2, True)],
    ),
    "dq_accepted_values": (
        "true",
        "column_name bad_value row_count",
        [("tier", "gold", 1), ("status", "Shipped", 1), ("event_type", "Search", 1)],
    ),
    "dq_relationships": (
        "true",
        "*",
        [
            ("order_customer", 11, 3, 0, 0, True),
            ("order_date", 11, 1, 0, 0, True),
            ("tier_customer", 7, 0, 0, 0, True),
            ("customer_tier", 4, 0, 1, 1, False),
            ("event_customer", 9, 6, 0, 0, True),
        ],
    ),
    "dq_unique_not_null": (
        "NOT (is_unique AND is_not_null)",
        "model row_count null_count duplicate_values duplicate_rows",
        [
            ("stg_customers", 4, 0, 1, 2),
            ("stg_web_events", 9, 0, 1, 2),
            ("fct_orders", 11, 0, 1, 2),
            ("agg_customer_lifetime", 4, 1, 0, 0),
        ],
    ),
    "source_column_profile": (
        "source_table = 'raw_customers' AND column_name IN ('email', 'region', 'full_name')",
        "null_count blank_count padded_count distinct_count top_value_count max_length",
        [(0, 0, 1, 3, 2, 16), (0, 1, 0, 3, 2, 5), (4, 0, 0, 0, 0, None)],
    ),
    "customer_attribute_history": (
        "crm_id = 'A'",
        "version_no unix_seconds(valid_from)%86400 unix_seconds(valid_to)%86400 is_current",
        [(1, None, 2 * 3600, False), (2, 3 * 3600, None, True)],
    ),
    "cdc_feed_audit": (
        "true",
        "op change_count repeat_count unexpected_count",
        [("insert", 1, 1, 1), ("delete", 1, 0, 0), ("update", 1, 0, 1)],
    ),
    "late_dim_rekey": (
        "true",
        "order_id crm_id old_tier new_tier",
        [("early", "A", None, "Silver"), ("shared", "B2", "gold", None)],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("shop"), **SOURCE_TABLES)


@pytest.fixture(scope="module")
def results(spark, shop) -> dict:
    jobs = all_jobs()

    def run_report(name: str) -> list[tuple]:
        condition, columns, _ = EXPECTED[name]
        return rows(
            jobs[name](spark, shop).filter(condition).selectExpr(*columns.split())
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == sort_nulls_last(EXPECTED[name][-1])


def test_every_staged_order_is_accepted_or_quarantined(spark, shop):
    all_jobs()["dq_order_quarantine"](spark, shop)
    assert rows(
        spark.table("quarantine.orders"), "order_id", F.sort_array("reasons")
    ) == [
        ("guest", ["net_mismatch"]),
        ("nameless", ["bad_timestamp", "missing_amount", "missing_email"]),
    ]
    accepted_ids = "bronze early gold no_entry refund shared too_late untiered".split()
    assert rows(spark.table("staging.accepted_orders"), "order_id") == [
        (o,) for o in accepted_ids
    ]

"""Tests for CDC across multiple runs: incrementally updated tables must match a full rebuild."""

from datetime import date

import pytest

from martwright.incremental import jobs
from martwright.incremental.drift import dq_mart_drift
from martwright.incremental.sources import CUSTOMERS, ORDERS, TIERS
from martwright.operators.skew import BROADCAST_BYTES_OPTION, HOT_KEY_ROWS_OPTION
from martwright.plans.build import build_warehouse
from martwright.plans.load import load_raw_csv
from martwright.plans.publish import fct_orders, stg_orders
from tests.shop import change, customer, deliver, order, rows, tier

SOURCES = [ORDERS, CUSTOMERS, TIERS]


def small_shop(source_dir, num_customers: int) -> str:
    return deliver(
        source_dir,
        raw_customers=[
            customer(f"C{n}", f"{n}@example.com") for n in range(num_customers)
        ],
        raw_tier_history=[
            tier(f"C{n}", "Bronze", "2024-01-01") for n in range(num_customers)
        ],
        raw_orders=[order(f"O{n}", f"{n}@example.com") for n in range(num_customers)],
    )


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path, warehouse_dir
):
    def apply_changes(*changes: dict) -> list[tuple]:
        source = deliver(tmp_path / "source", cdc_orders=changes)
        orders_df = jobs.cdc_apply_orders(spark, source, warehouse_dir)
        return rows(orders_df, "order_id", "net_amount", "last_change_id")

    deliver(
        tmp_path / "source",
        raw_orders=[order(order_id, "a@example.com") for order_id in "ABC"],
    )
    newer = [
        change(5, "update", order("A", None, net=5.0)),
        change(6, "delete", {"order_id": "B"}),
    ]
    older = [
        change(1, "update", order("A", None, net=1.0)),
        change(2, "insert", order("B", None)),
    ]
    assert (
        apply_changes(*newer)
        == apply_changes(*older, *newer)
        == [("A", 5.0, 5), ("C", 10.0, None)]
    )
    assert ("B", 7.0, 7) in apply_changes(
        change(7, "insert", order("B", None, net=7.0))
    )

"""Test the physical plan properties that determine whether jobs scale to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.identity import graph
from martwright.models.customers import VERSION_PERIODS
from martwright.models.star import open_star
from martwright.operators import components
from martwright.operators.skew import (
    BROADCAST_BYTES_OPTION,
    HOT_KEY_ROWS_OPTION,
    HotKeys,
    look_up,
)
from martwright.registry import all_jobs
from martwright.storage.buckets import Wanted
from martwright.web.sessions import number_events
from martwright.web.stitching import stitch

TASKS = 16


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def like_a_large_table(set_option):
    """Simulate large-table planning by disabling broadcast joins and partition coalescing."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.shuffle.partitions", str(TASKS))
    set_option(HOT_KEY_ROWS_OPTION, "1000")
    set_option(BROADCAST_BYTES_OPTION, "0")


def test_orders_scan_pushes_down_status_filters_and_prunes_columns(spark, awkward):
    plan = explain_plan(open_star(spark, awkward).agg_revenue_daily, "formatted")
    scan = re.search(
        r"raw_orders.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert (
        "Not(EqualTo(status,test))" in scan[1]
        and "Not(EqualTo(status,refunded))" in scan[1]
    )
    assert re.findall(r"(\w+):", scan[2]) == [
        "customer_email",
        "order_timestamp",
        "net_amount",
        "status",
    ]


def test_fct_orders_scans_orders_once_and_uses_equi_joins(
    spark, awkward, like_a_large_table
):
    plan = explain_plan(open_star(spark, awkward).fct_orders, "formatted")
    assert (
        plan.count("raw_orders.parquet") == plan.count("raw_tier_history.parquet") == 1
    )
    assert not re.search("Broadcast|Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_fct_orders_shuffles_orders_once(spark, awkward, like_a_large_table, any_plan):
    plan = explain_plan(open_star(spark, awkward).fct_orders)
    assert plan.count("Exchange hashpartitioning(customer_email") == 1


@pytest.mark.parametrize(
    "name", ["web_sessionize", "web_identity_stitch", "order_sequence"]
)
def test_window_jobs_shuffle_once_without_hot_keys(spark, awkward, name):
    assert explain_plan(all_jobs()[name](spark, awkward)).count("Exchange") == 1


def test_low_hot_key_threshold_enables_skew_handling_on_small_files(
    spark, awkward, set_option
):
    set_option(HOT_KEY_ROWS_OPTION, "4")
    star = open_star(spark, awkward)
    assert "_piece" in explain_plan(star.fct_orders)
    assert "_place" in explain_plan(number_events(star.stg_web_events))


@pytest.mark.parametrize("transform", [number_events, stitch])
def test_event_transforms_balance_partitions_for_hot_browser(
    spark, like_a_large_table, transform
):
    events_df = spark.range(30_000).selectExpr(
        "string(id) AS event_id",
        "if(id % 3 = 0, 'hot', string(id % 2000)) AS anonymous_id",
        "timestamp_seconds(id * 60) AS event_timestamp",
        "if(id % 50 = 0, 'ann@example.com', NULL) AS customer_email",
    )
    result_df = transform(events_df)
    all_columns_predicate = F.hash(*result_df.columns) != 0
    assert largest_task_share(result_df.filter(all_columns_predicate)) < 2 / TASKS


@pytest.mark.parametrize("hot", ["'0'", "NULL"], ids=["trade_account", "no_address"])
def test_version_lookup_balances_partitions_for_hot_buyer(
    spark, like_a_large_table, hot
):
    orders_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id % 2000)) AS buyer",
        "date_from_unix_date(id % 701) AS day",
    )
    tiers_df = spark.range(4000).selectExpr(
        "string(id % 2000) AS email",
        "date_from_unix_date(id DIV 10) AS tier_valid_from",
    )
    joined_df = VERSION_PERIODS.look_up(
        orders_df, VERSION_PERIODS.close(tiers_df), "buyer", "day"
    )
    assert largest_task_share(joined_df) < 2 / TASKS


def test_hot_key_threshold_scales_with_table_size(spark, set_option):
    set_option(HOT_KEY_ROWS_OPTION, "10")
    keys_df = spark.range(100_000).selectExpr("if(id < 100, -1, id DIV 99) AS key")
    assert keys_df.filter(
        HotKeys.of(keys_df, "key").include("key")
    ).distinct().collect() == [(-1,)]


@pytest.mark.parametrize("hot", ["'0'", "NULL"], ids=["one_value", "no_value"])
def test_stored_row_filter_balances_partitions_for_hot_key(
    spark, like_a_large_table, hot
):
    key_expr = f"if(id % 3 = 0, {hot}, string(id % 2000)) AS key"
    stored_df = spark.range(30_000).selectExpr("id", key_expr)
    matched_df = Wanted.of(stored_df.filter("id < 1500"), "key").narrow(
        stored_df, "key"
    )
    assert largest_task_share(matched_df) < 2 / TASKS


def test_identity_clustering_balances_partitions_for_hot_browser_and_hub(
    spark, like_a_large_table, monkeypatch
):
    task_shares = []

    def look_up_spy(*args, **kwargs) -> DataFrame:
        joined_df = look_up(*args, **kwargs)
        if args[0].count() > 2000:
            task_shares.append(largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(graph, "look_up", look_up_spy)
    monkeypatch.setattr(components, "look_up", look_up_spy)
    logins_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS anonymous_id",
        "string(id) AS customer_email",
    )
    graph.build_identity_clusters(logins_df)
    assert len(task_shares) >= 4 and max(task_shares) < 2 / TASKS

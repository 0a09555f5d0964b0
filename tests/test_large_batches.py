"""Tests for batches and backlogs too large to broadcast. All rows are synthetic."""

import pickle

import pytest
from pyspark.sql import DataFrameWriter

from martwright.operators.broadcasts import sparing_broadcasts
from martwright.operators.skew import (
    BROADCAST_BYTES_OPTION,
    HOT_KEY_ROWS_OPTION,
    get_broadcast_threshold,
)
from martwright.plans.marts import FCT_ORDERS
from martwright.quality import checks, profile
from martwright.registry import all_jobs
from martwright.storage.buckets import MAX_BUCKETS, Wanted
from martwright.storage.scratch import materialize
from martwright.storage.tables import Layout, TableFiles, bucket_of
from tests.expected import assert_matches_expected
from tests.shop import NOON, at, deliver, event, order, rows
from tests.test_plans import explain_plan

BATCHED_JOBS = [
    "stream_cdc_revenue_daily",
    "stream_abandoned_carts",
    "dim_customer_incremental",
    "stream_web_events_ingest",
    "stream_web_sessions",
    "stream_traffic_hourly",
    "agg_customer_lifetime_incremental",
    "stream_checkout_order_match",
    "stream_fct_orders",
    "lifetime_daily_refresh",
]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_overlapping_batches_lower_broadcast_threshold_once_and_restore_config(
    spark, set_option
):
    set_option(BROADCAST_BYTES_OPTION, "3200")
    original_conf = spark.conf.getAll
    first_context = sparing_broadcasts(spark)
    first_context.__enter__()
    with sparing_broadcasts(spark):
        first_context.__exit__(None, None, None)
        assert get_broadcast_threshold(spark) == 100
        assert "Broadcast" not in explain_plan(
            spark.range(9).join(spark.range(3), "id")
        )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("count", [0, 3, 1_000_000])
def test_collected_bucket_ids_have_bounded_size_for_any_key_count(
    spark, monkeypatch, count
):
    keys_df = spark.range(count).selectExpr("nullif(id, 0) AS key")
    buckets = {
        n for (n,) in keys_df.select(bucket_of("key", MAX_BUCKETS)).distinct().collect()
    }
    collected = []
    original_collect = type(keys_df).collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(type(keys_df), "collect", collect_spy)
    assert Wanted.of(keys_df, "key").hashes == buckets
    assert collected and len(pickle.dumps(collected)) < 10_000


def test_large_partition_is_written_by_multiple_tasks_without_range_partitioning(
    spark, tmp_path, set_option, written_plans
):
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_option("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    one_day_df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "id", "id DIV 40000 AS day"
    )
    Layout(partition_by="day").writer(one_day_df).parquet(str(tmp_path / "days"))
    assert "rangepartitioning" not in written_plans[0]
    assert len(list(tmp_path.glob("days/day=0/*.parquet"))) == 4


def test_compare_rows_respects_duplicate_counts_and_null_positions(spark):
    actual = spark.sql(
        "VALUES ('a', NULL), ('b', 'b'), ('b', 'b'), ('c', ''), (NULL, NULL)"
    )
    expected = spark.sql("VALUES (NULL, 'a'), ('b', 'b'), ('c', NULL), (NULL, NULL)")
    assert checks.compare_rows(actual, expected).collect() == [(5, 2, 3, False)]


def test_cdc_batch_scans_fact_table_once(spark, awkward, monkeypatch):
    scanned_tables = []
    original_rows_in = Wanted.rows_in

    def rows_in_spy(self, tables, name, *args, **kwargs):
        scanned_tables.append(name)
        return original_rows_in(self, tables, name, *args, **kwargs)

    monkeypatch.setattr(Wanted, "rows_in", rows_in_spy)
    assert_matches_expected(
        all_jobs()["dq_mart_drift"](spark, awkward), "dq_mart_drift", awkward
    )
    assert scanned_tables.count(FCT_ORDERS) == 1


def test_skew_handling_does_not_shuffle_unused_columns(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option(BROADCAST_BYTES_OPTION, "0")
    set_option(HOT_KEY_ROWS_OPTION, "10")
    stored_df = materialize(
        spark.range(90).selectExpr("nullif(id % 3, 0) AS key", "id AS unread")
    )
    key_filter = Wanted.of(
        stored_df.select("key").filter("key IS DISTINCT FROM 2"), "key"
    )
    keys_df = key_filter.narrow(stored_df, "key").select("key")
    shuffles = [
        line for line in explain_plan(keys_df).splitlines() if "Exchange" in line
    ]
    assert shuffles and not [line for line in shuffles if "unread" in line]
    assert dict(keys_df.groupBy("key").count().collect()) == {None: 30, 1: 30}


def test_identity_map_skips_hot_key_detection(spark, awkward, set_option, monkeypatch):
    set_option(BROADCAST_BYTES_OPTION, "0")
    monkeypatch.delattr("martwright.operators.skew.HotKeys.of")
    name = "stream_identity_map"
    assert_matches_expected(all_jobs()[name](spark, awkward), name, awkward)


def test_profiling_task_count_scales_with_cell_count(spark, set_option, monkeypatch):
    set_option("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 100, raising=False)
    text_df = materialize(
        spark.range(1000).selectExpr("string(id) AS a", "string(id % 7) AS b")
    )
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    profiles = profile.profile_text_columns(spark, {"texts": text_df}).collect()
    assert {row.column_name: row.distinct_count for row in profiles} == {
        "a": 1000,
        "b": 7,
    }
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert len([stage for stage in stages if stage and stage.numTasks >= 20]) >= 2


def test_filtering_large_batch_shuffles_events_and_delivery_log_once_each(
    spark, tmp_path, set_option, written_plans
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option(BROADCAST_BYTES_OPTION, "0")
    source = deliver(
        tmp_path / "source",
        raw_web_events=[*[event("E1", "a", at())] * 2, event("E2", "b", at(days=4))],
        web_event_deliveries=[dict(delivery_id=1, event_id="E1", arrived_at=NOON)],
    )
    sessions_df = all_jobs()["stream_closed_sessions"](spark, source)
    assert sessions_df.select("anonymous_id", "event_count").collect() == [("a", 1)]
    (filter_plan,) = [plan for plan in written_plans if "arrived_at" in plan]
    assert filter_plan.count("Exchange") == 2


def test_checkout_matching_lists_files_once_per_history_table_per_batch(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    job = all_jobs()["stream_checkout_order_match"]
    listed_tables = []
    original_read = TableFiles.read
    checkouts = [
        event(f"E{day}", "b", at(days=day), "checkout_complete", "ann@shop.test")
        for day in (0, 1)
    ]
    orders = [
        order(f"O{day}", "ann@shop.test", at(days=day, minutes=-1)) for day in (0, 1)
    ]
    source = deliver(
        tmp_path / "source", raw_web_events=checkouts[:1], raw_orders=orders[1:]
    )
    assert rows(job(spark, source, warehouse_dir), "event_id", "order_id") == [
        ("E0", None)
    ]

    def read_spy(files: TableFiles, *args):
        listed_tables.append(files.location.rpartition("/")[2])
        return original_read(files, *args)

    monkeypatch.setattr(TableFiles, "read", read_spy)
    deliver(tmp_path / "source", raw_web_events=checkouts, raw_orders=orders)
    matches_df = job(spark, source, warehouse_dir)
    assert rows(matches_df, "event_id", "order_id") == [("E0", "O0"), ("E1", "O1")]
    assert (
        listed_tables.count("match_checkouts"),
        listed_tables.count("match_orders"),
    ) == (1, 1)

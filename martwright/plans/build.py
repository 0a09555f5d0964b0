"""Full warehouse builds: standard, gated by data quality tests, and resumed after a failed gate.

Each build runs in one transaction, so an interruption leaves the existing tables unchanged. A build
never modifies raw tables that were loaded into the warehouse or are maintained from feeds. It uses
them as they are and imports only the rest from the source, which may be the warehouse itself.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.money import from_cents, to_cents
from martwright.models.domains import TIERS
from martwright.models.staging import STAGING_MODELS
from martwright.models.star import (
    AGGREGATES,
    CORE_MARTS,
    LAYERS,
    StarSchema,
    star_from_raw,
    published_name,
    star_from_warehouse,
)
from martwright.operators.frames import count_rows, literal_frame, union_all
from martwright.plans.marts import CLEANED_TIER_LOG, store_model
from martwright.plans.publish import define_staging_view
from martwright.quality import suite
from martwright.registry import job
from martwright.sources.raw import (
    import_sources,
    has_unchecked_keys,
    quarantine_keys,
    raw_name,
)
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Snapshot, Transaction, Warehouse

STATUS_TABLE = "audit.build_status"

# Marts downstream of the tier log, which must not be built if it fails validation.
GATED_MARTS = (*CORE_MARTS, *AGGREGATES)

_NET_COLUMNS = {
    "stg_orders": "net_amount",
    "fct_orders": "net_amount",
    "agg_revenue_daily": "net_revenue",
    "agg_customer_lifetime": "lifetime_net_revenue",
}

NodeStatus = tuple[str, str, str, int | None]


@job
def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild, test and publish all nine models, and report their row counts and net totals."""
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        import_sources(transaction, source_dir, RAW_SCHEMAS)
        rebuild(transaction)
    return _summarize_models(lambda model: spark.table(published_name(model)))


@job
def build_warehouse_gated(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build with quality gates, skipping the downstream marts if the tier log fails a test.

    Returns the status of every model and test, and records it for :func:`build_warehouse_resume`.
    """
    return _build_gated(Warehouse(spark, warehouse_dir), source_dir)


@job
def build_warehouse_resume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume a gated build: quarantine invalid tier rows and build the remaining models.

    Runs a gated build first if the warehouse has no record of one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(STATUS_TABLE):
        _build_gated(warehouse, source_dir)
    models_to_rebuild = ("stg_tier_history", *GATED_MARTS)
    previous_statuses = warehouse.read(STATUS_TABLE).filter(
        "kind = 'model' AND status != 'skipped'"
    )
    reused_statuses = [
        (model.node, "model", "kept", model.row_count)
        for model in previous_statuses.collect()
        if model.node not in models_to_rebuild
    ]

    with warehouse.transaction() as transaction:
        star = star_from_raw(transaction)
        valid_df, rejected_df = split_tier_log(star.stg_tier_history)
        tier_log, _ = run_in_parallel(
            spark,
            lambda: transaction.replace(published_name("stg_tier_history"), valid_df),
            lambda: transaction.replace("quarantine.tier_history", rejected_df),
        )
        star.use_stored("stg_tier_history", tier_log)
        transaction.progress[CLEANED_TIER_LOG] = transaction.version(
            raw_name("raw_tier_history")
        )
        staging_failures, mart_failures = run_in_parallel(
            spark,
            lambda: suite.run_tests(transaction, suite.staging_tests(star)),
            lambda: build_marts(transaction, star),
        )
        return _record_build_results(
            transaction,
            reused_statuses + _get_built_statuses(star, models_to_rebuild),
            staging_failures | mart_failures,
        )


def rebuild(transaction: Transaction) -> StarSchema:
    """Build every model from the warehouse's raw tables, and store the results of all tests."""
    star = _prepare_star(transaction)
    staging_failures, mart_failures = run_in_parallel(
        transaction.spark,
        lambda: _build_ungated(transaction, star),
        lambda: build_marts(transaction, star),
    )
    suite.store_results(transaction, staging_failures | mart_failures)
    return star


def build_marts(transaction: Transaction, star: StarSchema) -> dict[str, int]:
    """Store the dimension, fact and both aggregate tables, and return failure counts per test."""

    def store_and_test(aggregate: str) -> dict[str, int]:
        store_model(transaction, star, aggregate)
        return suite.run_tests(transaction, suite.aggregate_tests(star, aggregate))

    for mart in CORE_MARTS:
        store_model(transaction, star, mart)
    daily_failures, lifetime_failures = run_in_parallel(
        transaction.spark,
        *[partial(store_and_test, aggregate) for aggregate in AGGREGATES]
    )
    return daily_failures | lifetime_failures


def summarize_stored_models(snapshot: Snapshot) -> DataFrame:
    """Return the layer, materialization, row count and net total of every model in a snapshot."""
    return _summarize_models(partial(getattr, star_from_warehouse(snapshot)))


def split_tier_log(tier_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the staged tier log into rows that pass both tier tests and rejected rows.

    Deduplicates by customer and day, keeping one row with the greatest known tier. Every other row
    is rejected with a ``reason``. A materialized row id breaks ties between duplicates, which
    avoids sorting them all in one task.
    """
    indexed_df = materialize(
        tier_log.withColumn("row_no", F.monotonically_increasing_id())
    )
    is_valid_tier = F.coalesce(F.col("tier").isin(*TIERS), F.lit(True))
    valid_df = (
        indexed_df.filter(is_valid_tier)
        .groupBy("crm_id", "valid_from")
        .agg(F.max(F.struct("tier", "row_no")).alias("best"))
        .select("crm_id", "best.*", "valid_from")
    )
    reason = F.when(is_valid_tier, "repeated_day").otherwise("unknown_tier")
    rejected_df = indexed_df.join(valid_df, "row_no", "left_anti").withColumn(
        "reason", reason
    )
    return valid_df.drop("row_no"), rejected_df.drop("row_no")


def _prepare_star(transaction: Transaction) -> StarSchema:
    """Quarantine loaded rows with invalid keys, and return the star schema to build."""
    star = star_from_raw(transaction)
    steps = []
    for model in STAGING_MODELS:
        if has_unchecked_keys(transaction, model.source):
            raw_df = transaction.read(raw_name(model.source))
            steps.append(partial(quarantine_keys, transaction, model.source, raw_df))
            steps.append(partial(star.keep, model.name))
    run_in_parallel(transaction.spark, *steps)
    return star


def _build_ungated(transaction: Transaction, star: StarSchema) -> dict[str, int]:
    """Publish the staging views and date dimension, and return failure counts per staging test."""
    for model in STAGING_MODELS:
        define_staging_view(transaction, model)
    failures, _ = run_in_parallel(
        transaction.spark,
        lambda: suite.run_tests(transaction, suite.staging_tests(star)),
        lambda: store_model(transaction, star, "dim_date"),
    )
    return failures


def _build_gated(warehouse: Warehouse, source_dir: str) -> DataFrame:
    with warehouse.transaction() as transaction:
        import_sources(transaction, source_dir, RAW_SCHEMAS)
        star = _prepare_star(transaction)
        failures = _build_ungated(transaction, star)
        if any(failures.values()):
            statuses = _get_built_statuses(
                star, [model for model in LAYERS if model not in GATED_MARTS]
            )
            statuses += [(model, "model", "skipped", None) for model in GATED_MARTS]
            statuses += [(test, "test", "skipped", None) for test in suite.MART_TESTS]
        else:
            failures |= build_marts(transaction, star)
            statuses = _get_built_statuses(star, LAYERS)
        return _record_build_results(transaction, statuses, failures)


def _get_built_statuses(star: StarSchema, models: Iterable[str]) -> list[NodeStatus]:
    counts = count_rows({model: getattr(star, model) for model in models})
    return [(model, "model", "built", count) for model, count in counts.items()]


def _record_build_results(
    transaction: Transaction, statuses: list[NodeStatus], failures: dict[str, int]
) -> DataFrame:
    """Store the test results and node statuses, and return the status table."""
    spark = transaction.spark
    test_statuses = [
        (test, "test", "failed" if n else "passed", n) for test, n in failures.items()
    ]
    schema = "node string, kind string, status string, row_count bigint"
    status_df, _ = run_in_parallel(
        spark,
        lambda: transaction.replace(
            STATUS_TABLE, literal_frame(spark, statuses + test_statuses, schema)
        ),
        lambda: suite.store_results(transaction, failures),
    )
    return status_df


def _summarize_models(read_model: Callable[[str], DataFrame]) -> DataFrame:
    def summarize_model(model: str, layer: str) -> DataFrame:
        net_amount = (
            F.col(_NET_COLUMNS[model])
            if model in _NET_COLUMNS
            else F.lit(None).cast("double")
        )
        return read_model(model).select(
            F.lit(model).alias("model"),
            F.lit(layer).alias("layer"),
            F.lit("view" if layer == "staging" else "table").alias("materialization"),
            F.count("*").alias("row_count"),
            from_cents(F.sum(to_cents(net_amount))).alias("net_total"),
        )

    return union_all(summarize_model(model, layer) for model, layer in LAYERS.items())

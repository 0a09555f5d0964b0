"""Erase the PII of customers deleted in the CRM, while preserving financial history.

Their customer records and tier history are deleted. Their orders and events are retained with the
email set to null. Earlier commits still reference the old files: to complete an erasure, compact
the warehouse and delete the folders that it then lists.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import run_in_parallel
from martwright.functions.cleaning import normalize_email, trim_whitespace
from martwright.models.staging import STAGING_MODELS
from martwright.models.star import AGGREGATES, CORE_MARTS, StarSchema, published_name
from martwright.operators.frames import (
    prevent_filter_pushdown,
    count_rows,
    missing_values,
    union_all,
)
from martwright.operators.skew import look_up
from martwright.plans.build import rebuild
from martwright.quality import checks
from martwright.registry import job
from martwright.sources.parquet import read_source
from martwright.sources.raw import (
    has_unchecked_keys,
    load_missing,
    load_unchecked,
    raw_name,
)
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.scratch import Materializer, workspace
from martwright.storage.warehouse import Transaction, Warehouse

_MARTS = (*CORE_MARTS, *AGGREGATES)

# PII columns, each with the SQL expression that normalizes it to the erasure list's format.
_PII_EXPRESSIONS = {
    "crm_id": "'id:' || crm_id",
    "email": f"'address:' || nullif({normalize_email('email')}, '')",
    "customer_email": f"'address:' || {normalize_email('customer_email')}",
}

# The join key that matches each raw table's rows against the erasure list.
_SUBJECT_KEY_BY_TABLE = {
    "raw_customers": _PII_EXPRESSIONS["crm_id"],
    "raw_tier_history": f"'id:' || {trim_whitespace('crm_id')}",
    "raw_orders": _PII_EXPRESSIONS["customer_email"],
    "raw_web_events": _PII_EXPRESSIONS["customer_email"],
}


def get_deleted_customers(changes: DataFrame) -> DataFrame:
    """Return each ``crm_id`` whose latest change in the CRM's CDC feed is a delete."""
    latest_ops = changes.groupBy("crm_id").agg(F.max_by("op", "change_id").alias("op"))
    return latest_ops.filter("op = 'delete'").select("crm_id")


def erase_deleted_customers(warehouse: Warehouse, changes: DataFrame) -> None:
    """Erase customers found by :func:`get_deleted_customers` from raw tables and rebuild the marts.

    Runs in one transaction, which commits only if no erased value remains in any id or email
    column. Emails shared with a remaining customer are retained. No-op if there is nothing to erase.
    """
    with workspace(
        warehouse.spark
    ) as checkpoint, warehouse.transaction() as transaction:
        erasure_keys = _get_identifiers_to_erase(
            transaction.read(raw_name("raw_customers")), changes, checkpoint
        )
        flagged_dfs = {
            table: _marked(transaction, table, erasure_keys) for table in RAW_SCHEMAS
        }
        match_counts = count_rows(
            {table: df.filter("_erased") for table, df in flagged_dfs.items()}
        )
        if affected_tables := list(filter(match_counts.get, match_counts)):
            steps = [
                partial(_rewrite_raw_table, transaction, table, flagged_dfs[table])
                for table in affected_tables
            ]
            run_in_parallel(warehouse.spark, *steps)
            residual_pii = _scan_pii_values(transaction, rebuild(transaction)).join(
                erasure_keys, "_value"
            )
            checks.assert_tests_pass(nothing_erased_is_left=residual_pii.distinct())


@job
def erase_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase customers deleted in the CRM from raw tables and marts, and count the affected rows.

    Any raw tables missing from the warehouse are loaded first, and the models are rebuilt.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    qualified_names = {table: raw_name(table) for table in RAW_SCHEMAS}
    qualified_names |= {mart: published_name(mart) for mart in _MARTS}
    with warehouse.transaction() as transaction:
        load_missing(transaction, source_dir)
        if transaction.changed or not all(
            map(transaction.has, qualified_names.values())
        ):
            rebuild(transaction)

    before = warehouse.as_of(warehouse.commit_no)
    erase_deleted_customers(warehouse, read_source(spark, source_dir, "cdc_customers"))
    return union_all(
        _summarize_erasure(
            table,
            _select_comparison_columns(table, before.read(name)),
            _select_comparison_columns(table, warehouse.read(name)),
        )
        for table, name in qualified_names.items()
    )


def _select_comparison_columns(table: str, df: DataFrame) -> DataFrame:
    """Select the columns needed to compare rows before and after an erasure.

    One column is enough for a raw table: every row with an erased value is redacted or deleted, and
    no other row changes. A row is therefore unchanged if and only if its value is still present.
    """
    if table not in RAW_SCHEMAS:
        return df
    return df.select("customer_email" if "customer_email" in df.columns else "crm_id")


def _summarize_erasure(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows before and after an erasure, and the original rows that no longer have a match."""
    combined_df = union_all(
        [before.selectExpr("*", "1 AS _old"), after.selectExpr("*", "1 AS _new")]
    )
    counts = combined_df.groupBy(*before.columns).agg(
        F.count("_old").alias("_old"), F.count("_new").alias("_new")
    )
    return counts.selectExpr(
        f"'{table}' AS table_name",
        "coalesce(sum(_old), 0) AS rows_before",
        "coalesce(sum(_new), 0) AS rows_after",
        "coalesce(sum(_old) FILTER (WHERE _new = 0), 0) AS affected_rows",
    )


def _get_identifiers_to_erase(
    customers: DataFrame, changes: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return deleted ids and all emails they ever used, except those a remaining customer has."""
    deleted_ids = checkpoint(get_deleted_customers(changes))
    email_expr = f"{_PII_EXPRESSIONS['email']} AS _value"
    email_history = union_all(
        df.select("crm_id", "email") for df in (customers, changes)
    ).distinct()
    emails_to_erase = missing_values(
        "_value",
        email_history.join(deleted_ids, "crm_id").selectExpr(email_expr),
        customers.join(deleted_ids, "crm_id", "left_anti").selectExpr(email_expr),
    )
    identifiers = emails_to_erase.union(
        deleted_ids.selectExpr(_PII_EXPRESSIONS["crm_id"])
    )
    return checkpoint(identifiers.withColumn("_erased", F.lit(True)))


def _marked(transaction: Transaction, table: str, erasure_keys: DataFrame) -> DataFrame:
    df = transaction.read(raw_name(table))
    keyed_df = df.withColumn("_value", F.expr(_SUBJECT_KEY_BY_TABLE[table]))
    return look_up(
        keyed_df, erasure_keys, "_value", spread_by=F.hash(*df.columns)
    ).drop("_value")


def _rewrite_raw_table(transaction: Transaction, table: str, marked: DataFrame) -> None:
    is_unaffected = F.col("_erased").isNull()
    if "customer_email" in marked.columns:
        df = marked.withColumn(
            "customer_email", F.when(is_unaffected, F.col("customer_email"))
        )
    else:
        df = marked.filter(is_unaffected)
    if has_unchecked_keys(transaction, table):
        load_unchecked(transaction, table, df.drop("_erased"))
    else:
        transaction.replace(raw_name(table), df.drop("_erased"))


def _scan_pii_values(transaction: Transaction, star: StarSchema) -> DataFrame:
    """Return every id and email in the raw tables, staging models and marts.

    Values are deduplicated first, so each distinct spelling is normalized once and yields one row.
    """
    models = [*(model.name for model in STAGING_MODELS), *_MARTS]
    dfs = [transaction.read(raw_name(table)) for table in RAW_SCHEMAS]
    dfs += [getattr(star, model) for model in models]

    def scan_column(column: str) -> DataFrame:
        raw_values = union_all(df.select(column) for df in dfs if column in df.columns)
        return prevent_filter_pushdown(raw_values.distinct(), column).selectExpr(
            f"{_PII_EXPRESSIONS[column]} AS _value"
        )

    return union_all(map(scan_column, _PII_EXPRESSIONS))

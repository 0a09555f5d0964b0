"""Column profiling of the raw sources, to find data quality issues before designing staging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.cleaning import trim_whitespace
from martwright.models.star import open_star
from martwright.operators.frames import count_rows, literal_frame, union_all
from martwright.registry import job
from martwright.session import session_options
from martwright.sources.schemas import RAW_SCHEMAS
from martwright.storage.scratch import materialize

# Target cells (rows x columns) per task, since each task holds its distinct values in memory.
CELLS_PER_TASK = 1_000_000


def profile_text_columns(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Compute exact statistics for every string column, in one pass over each table."""
    columns: list[tuple[int, str, str]] = []
    unpivoted_dfs = []
    for table, df in tables.items():
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        unpivoted_dfs.append(
            df.select(
                F.posexplode(F.array(*string_cols)).alias("position", "value")
            ).select((F.col("position") + len(columns)).alias("column_no"), "value")
        )
        columns += [
            (index, table, name) for index, name in enumerate(string_cols, len(columns))
        ]

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows"))

    value = F.col("value")
    trimmed = F.expr(trim_whitespace("value"))
    count_exprs = {
        "row_count": F.sum("rows"),
        "null_count": F.sum(row_count_if(value.isNull())),
        "blank_count": F.sum(row_count_if(trimmed == "")),
        "padded_count": F.sum(row_count_if((trimmed != "") & (trimmed != value))),
        "distinct_count": F.count(value),
        "top_value_count": F.max(row_count_if(value.isNotNull())),
    }
    profiles = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )
    with session_options(spark, _task_options(spark, tables, columns)):
        profiles = materialize(profiles)
    return (
        literal_frame(
            spark, columns, "column_no int, source_table string, column_name string"
        )
        .join(profiles, "column_no", "left")
        .fillna(0, list(count_exprs))
        .drop("column_no")
    )


@job
def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw text columns: nulls, blanks, padding, distinct values and length."""
    read_raw = open_star(spark, source_dir).raw
    return profile_text_columns(
        spark, {table: read_raw(table) for table in RAW_SCHEMAS}
    )


def _task_options(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    columns: list[tuple[int, str, str]],
) -> dict[str, str]:
    """Return Spark options that scale the partition count with the input to limit task size."""
    row_counts = count_rows(tables)
    num_cells = sum(row_counts[table] for _, table, _ in columns)
    num_tasks = str(
        max(spark.sparkContext.defaultParallelism, -(-num_cells // CELLS_PER_TASK))
    )
    return {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

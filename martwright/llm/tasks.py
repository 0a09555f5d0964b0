"""Helpers for running Python on Arrow data inside Spark tasks, in bounded-size chunks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.columns import ColumnSteps
from martwright.storage.scratch import temporary_folder

# Chunk size, in bytes for strings or elements for lists. Intermediate arrays can be up to 50x
# the size of the chunk they are derived from.
CHUNK_SIZE = 1 << 20

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, like ``--py-files``."""
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it was imported from an archive the executors have too.
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_path = (
            temporary_folder(spark, "code").absolute()
            / f"martwright-{uuid.uuid4().hex}.zip"
        )
        zip_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield chunks of a string or list array, each at most ``size`` excluding its first value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(
        np.diff(cumulative_sizes // size, prepend=-1, append=-1)
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield values[start:end]


def with_python_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add columns computed by an Arrow UDF. Only the input column is serialized to Python.

    Args:
        df: the input DataFrame.
        input_col: a string or array column.
        func: maps a chunk of ``input_col`` to one array or list per output column.
        output_ddl: the schema of the output columns, as a DDL string.
        chunk_size: see :func:`iter_chunks`.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                results = zip(func(chunk), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    steps = ColumnSteps(df)
    result = steps.once(process_chunks(input_col))
    return steps.finish(**{name: result[name] for name in schema.names})

"""Flat token files: concatenated token ids, with a separator token after each document.

These files have no index, so finding document lengths requires a scan. Each task scans blocks of
a file for the separator. A prefix scan over one summary row per block then gives every block the
number of preceding documents and the offset at which the last one ended, which resolves documents
that span blocks. No task has to read a whole file, and tokens are never shuffled.

Tasks open the files with PyArrow, so the directory must be on a filesystem that PyArrow supports.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.tasks import iter_chunks, ship_library
from martwright.storage.paths import SharedPath
from martwright.storage.scratch import materialize

_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype of token ids, such as ``<u2`` or ``<u4``."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        """The number of bytes per token."""
        return np.dtype(self.dtype).itemsize


def count_tokens(
    spark: SparkSession, input_dir: str, fmt: TokenFormat, block_tokens: int = 1 << 21
) -> DataFrame:
    """Count the tokens of each document in the files under ``input_dir``, recursively.

    Consecutive separators denote an empty document. Any bytes after a file's last separator, even
    a partial token, form a final document with ``terminated`` set to false. Empty files produce no
    rows, and files whose names start with ``_`` or ``.`` are skipped. Results do not depend on
    ``block_tokens``, the number of tokens scanned per block.

    Returns:
        One row per document with ``file``, ``position`` (zero-based index within the file),
        ``first_token`` (offset in tokens), ``n_tokens`` (excluding the separator) and
        ``terminated``.
    """
    ship_library(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    files = listing.filter("length > 0").select(F.col("path").alias("file"), "length")
    total_bytes = files.select(F.sum("length")).first()[0] or 0
    num_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)
    starts = F.expr(f"sequence(0, (length - 1) DIV {fmt.width}, {block_tokens}L)")
    blocks = files.withColumn("start", F.explode(starts)).repartition(
        num_tasks, "file", "start"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(fmt, block_tokens, **block)
                ends_array = pa.ListArray.from_arrays([0, len(ends)], ends)
                yield batch.slice(row_index, 1).append_column("ends", ends_array)

    scanned = blocks.mapInArrow(
        scan, "file string, length long, start long, ends array<long>"
    )
    scanned = materialize(
        scanned.withColumns({"n_ends": F.size("ends"), "last_end": F.array_max("ends")})
    )
    window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        *("file", "start"),
        F.coalesce(F.sum("n_ends").over(window), F.lit(0)).alias("ended_before"),
        F.coalesce(F.max("last_end").over(window), F.lit(-1)).alias("end_before"),
    )
    bounds = "arrays_zip(slice(array_prepend(ends, end_before), 1, n_ends), ends)"
    return (
        scanned.join(prefix_stats, ["file", "start"])
        .selectExpr(
            "file",
            "length",
            "ended_before",
            f"posexplode({bounds}) AS (number, border)",
        )
        .selectExpr(
            "file",
            "ended_before + number AS position",
            "border.`0` + 1 AS first_token",
            "border.ends - border.`0` - 1 AS n_tokens",
            f"border.ends < length DIV {fmt.width} AS terminated",
        )
    )


def write_token_files(
    tokenized: DataFrame, output_dir: str, fmt: TokenFormat
) -> DataFrame:
    """Write (``doc_id``, ``token_ids``) rows to a new or empty directory, one file per partition.

    A null array is written as an empty document. Token ids that equal the separator or are out of
    range for the dtype raise an error. Each file is written to a temporary path and renamed on
    completion. Output is deterministic, so task retries are idempotent.

    Returns:
        The ``file`` and ``position`` of each ``doc_id``.
    """
    ship_library(tokenized.sparkSession)
    output_path = SharedPath(tokenized.sparkSession, output_dir).absolute()
    if output_path.count("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = str(output_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        filename = f"tokens-{context.partitionId():06}.bin"
        fs, parent_dir = _resolve_filesystem(output_uri)
        fs.create_dir(parent_dir)
        temp_path = f"{parent_dir}/_{filename}.{context.taskAttemptId()}"
        docs_written = 0
        with fs.open_output_stream(temp_path) as stream:
            for batch in batches:
                for chunk in iter_chunks(batch["token_ids"]):
                    stream.write(_serialize_tokens(chunk, fmt))
                locations = {
                    "file": pa.repeat(f"{output_uri}/{filename}", len(batch)),
                    "position": np.arange(docs_written, docs_written + len(batch)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations})
                docs_written += len(batch)
        fs.move(temp_path, f"{parent_dir}/{filename}")

    docs = tokenized.select(F.col("doc_id").cast("long"), "token_ids")
    sorted_docs = docs.sortWithinPartitions("doc_id", "token_ids")
    return materialize(
        sorted_docs.mapInArrow(
            write_partition, "doc_id long, file string, position long"
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _find_document_ends(
    fmt: TokenFormat, block_tokens: int, file: str, length: int, start: int
) -> np.ndarray:
    """Return a block's separator offsets, plus the EOF offset if it ends an unterminated file."""
    offset = start * fmt.width
    size = min(block_tokens * fmt.width, length - offset)
    fs, path = _resolve_filesystem(file)
    with fs.open_input_file(path) as stream:
        tokens = np.frombuffer(
            stream.read_at(size, offset), fmt.dtype, size // fmt.width
        )
    ends = np.flatnonzero(tokens == fmt.separator)
    terminated_bytes = (ends[-1] + 1) * fmt.width if len(ends) else 0
    if offset + size == length and terminated_bytes < size:
        ends = np.append(ends, len(tokens))
    return start + ends


def _serialize_tokens(token_ids: pa.Array, fmt: TokenFormat) -> bytes:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    if ((ids < 0) | (ids > np.iinfo(fmt.dtype).max) | (ids == fmt.separator)).any():
        raise ValueError(f"a document has an id that {fmt} cannot hold")
    ends = np.cumsum(pc.list_value_length(token_ids).fill_null(0).to_numpy())
    return np.insert(ids.astype(fmt.dtype), ends, fmt.separator).tobytes()

"""Substring deduplication: remove long passages that also occur in an earlier document.

Most word windows in a corpus are unique, and grouping them all would shuffle several times its
size. Instead, documents are hash-partitioned into small blocks in a shuffle shared by three passes:

1. Each block counts its windows in a count-min sketch, and the sketches are merged.
2. Windows estimated to occur in at least two documents are grouped exactly by a 128-bit
   fingerprint. The sketch never underestimates, so no duplicate is missed. Each block deduplicates
   locally and emits each window once, so even a passage in a third of all documents causes no skew.
3. Each block removes the windows that first occur in another document.

A window is hashed into the sketch by its minimizer, the minimum hash among its n-grams of half its
length. Equal windows have equal minimizers, and overlapping windows usually share one, which makes
the sketch 13 times smaller for 50-word windows.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from martwright.llm.arrays import changes, lengths_to_offsets, concat_ranges
from martwright.llm.columns import unused_column_prefix
from martwright.llm.count_min import CountMinConfig
from martwright.llm.tasks import ship_library
from martwright.llm.words import Words, hash_ngrams

_ROW_OVERHEAD_BYTES = 64
_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 2 << 20,
    bytes_per_cell: float = 2,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched on the original input. Whitespace between the remaining words is preserved,
    and texts with nothing removed (including null, empty or shorter than a window) are unchanged.
    Rows with equal ids are not deduplicated against each other, and null ids sort last.

    Args:
        docs: a DataFrame with an integer ``doc_id`` and a ``text`` column.
        window: the number of consecutive words in a passage.
        block_bytes: the mean text size per block. Does not affect results.
        bytes_per_cell: bytes of text per cell in a sketch row. Higher values send more false
            positives to the exact pass. Does not affect results.

    Returns:
        Every row, with the deduplicated ``text``, ``n_words`` (before removal) and ``n_removed``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    size_expr = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    )
    total_bytes = docs.select(size_expr).first()[0] or 0
    n_blocks = max(
        total_bytes // block_bytes + 1, 4 * spark.sparkContext.defaultParallelism
    )
    count_min = CountMinConfig(width=int(total_bytes / bytes_per_cell) + 1)

    block_col = unused_column_prefix(docs)
    docs = docs.drop("n_words", "n_removed").withColumn(
        "text", F.col("text").cast("string")
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    blocks = docs.withColumn(block_col, block_id).groupBy(block_col)

    def build_sketch(rows: pa.Table) -> pa.Table:
        cells, counts = count_min.sketch(
            _DocumentBlock(rows, window).distinct_minimizers()
        )
        return _make_block_table(rows[block_col], {"count": counts, "cell": cells})

    def find_candidates(rows: pa.Table, frequent_cells: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window)
        is_candidate = block.estimated_repeats(
            count_min, frequent_cells["cell"].to_numpy()
        )
        return _make_block_table(rows[block_col], block.claims(is_candidate))

    def remove_windows(rows: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        starts = block_duplicates["starts"].combine_chunks().flatten().to_numpy()
        return _DocumentBlock(rows.drop_columns(block_col), window).without(starts)

    sketches = blocks.applyInArrow(build_sketch, "block long, count long, cell long")
    candidates = blocks.cogroup(
        count_min.cells_reaching(sketches, 2).groupBy("block")
    ).applyInArrow(
        find_candidates,
        "block long, holder long, starts array<int>, high long, low long",
    )
    duplicates = (
        candidates.withColumn(
            "first", F.min("holder").over(Window.partitionBy("high", "low"))
        )
        .filter("holder IS NULL OR holder > first")
        .select("block", "starts")
    )
    schema = (
        StructType(list(docs.schema))
        .add("n_words", LongType())
        .add("n_removed", LongType())
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        remove_windows, schema
    )


def _make_block_table(block_ids: pa.ChunkedArray, columns: dict) -> pa.Table:
    table = pa.table(columns)
    return table.add_column(0, "block", pa.repeat(block_ids[0], len(table)))


class _DocumentBlock:
    """A block of documents, sorted so that word indices are stable across passes."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._window = window
        self._words = Words.of(self._rows["text"].combine_chunks())
        n_windows = np.maximum(self._words.counts - window + 1, 0)
        self._starts = concat_ranges(self._words.offsets[:-1], n_windows)
        self._row_of = np.repeat(np.arange(len(rows)), n_windows)

    def distinct_minimizers(self) -> np.ndarray:
        """Return the minimizers, deduplicated within each document."""
        is_run_start = changes(self._minimizers, self._row_of)
        minimizers = self._minimizers[is_run_start]
        row_indices = self._row_of[is_run_start]
        order = np.argsort(minimizers, kind="stable")
        return minimizers[order][changes(minimizers[order], row_indices[order])]

    def estimated_repeats(
        self, count_min: CountMinConfig, frequent_cells: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that the merged sketch counts more than once."""
        is_run_start = changes(self._minimizers)
        return count_min.may_reach(self._minimizers[is_run_start], frequent_cells)[
            np.cumsum(is_run_start) - 1
        ]

    def claims(self, is_candidate: np.ndarray) -> dict:
        """Return a row per distinct candidate window, with its lowest local doc id and offsets.

        An extra row with a null ``holder`` lists the duplicates already resolved within the block.
        """
        starts = self._starts[is_candidate]
        doc_ids = self._rows["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        high, low = (
            hash_ngrams(self._hashes, self._window, seed)[starts] for seed in (1, 2)
        )
        order = np.lexsort((low, high))
        starts, high, low = starts[order], high[order], low[order]
        window_doc_ids = doc_ids[self._row_of[is_candidate]][order]

        is_first = changes(high, low)
        group_ids = np.cumsum(is_first) - 1
        in_first_doc = window_doc_ids == window_doc_ids[is_first][group_ids]
        sizes = np.append(
            np.bincount(group_ids[in_first_doc]), np.count_nonzero(~in_first_doc)
        )
        grouped_starts = np.concatenate(
            (starts[in_first_doc], np.sort(starts[~in_first_doc]))
        ).astype(np.int32)
        salt = self._hashes.sum(keepdims=True) + doc_ids[:1].view(np.uint64)
        return {
            "holder": pa.concat_arrays(
                [pa.array(window_doc_ids[is_first]), pa.nulls(1, pa.int64())]
            ),
            "starts": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32), grouped_starts
            ),
            "high": np.append(high[is_first], salt).view(np.int64),
            "low": np.append(low[is_first], salt).view(np.int64),
        }

    def without(self, window_starts: np.ndarray) -> pa.Table:
        """Return the rows with the given windows' words and their trailing whitespace removed."""
        words = self._words
        n_started = np.cumsum(np.bincount(window_starts, minlength=len(words.starts)))
        is_removed = n_started > np.pad(n_started, (self._window, 0))[: len(n_started)]
        n_removed = np.diff(lengths_to_offsets(is_removed)[words.offsets])

        texts = self._rows["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(n_removed):
            word_slice = slice(words.offsets[row], words.offsets[row + 1])
            offsets = np.append(
                words.starts[word_slice] - words.text_offsets[row], len(texts[row])
            )
            bounds = [
                0,
                *offsets[np.diff(is_removed[word_slice], prepend=False, append=False)],
                None,
            ]
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
        deduped_texts = pa.array(texts, pa.binary()).view(pa.string())
        return (
            self._rows.set_column(
                self._rows.schema.get_field_index("text"), "text", deduped_texts
            )
            .append_column("n_words", pa.array(words.counts))
            .append_column("n_removed", pa.array(n_removed))
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._words.hashes()

    @cached_property
    def _minimizers(self) -> np.ndarray:
        ngram_size = self._window // 2 + 1
        min_hashes = hash_ngrams(self._hashes, ngram_size)
        width = 1
        while step := min(width, self._window - ngram_size + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes[self._starts]

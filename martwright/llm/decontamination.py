"""Benchmark decontamination: detect and remove passages that overlap with test items.

The items are compiled into a suffix automaton, and each task streams its documents through it, so
the search needs no shuffle. The automaton is broadcast, so its size is capped and larger benchmarks
are sharded. The corpus is then scanned once per shard and joined once with the spans matched by
the earlier shards.
"""

import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martwright.llm.columns import (
    ColumnSteps,
    to_valid_utf8,
    row_key,
    unused_column_prefix,
)
from martwright.llm.suffix_automaton import SuffixAutomaton
from martwright.llm.tasks import iter_chunks, ship_library
from martwright.operators.frames import union_all
from martwright.operators.skew import look_up
from martwright.storage.scratch import materialize

# Replaces a removed passage. It counts as a word, so its neighbours cannot form a new n-gram match.
OMISSION_MARKER = "…"

# Words are runs of letters, digits and non-ASCII characters. ASCII letters are lowercased.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "cut_text": pa.string(),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds at which a document's overlap with a test item counts as contamination.

    Attributes:
        length: Number of consecutive matching words that counts as contamination.
        coverage: A shorter match also counts if it covers this fraction of the item.
        shard_bytes: Maximum bytes of text per automaton, excluding its largest item. An automaton
            uses about 100 times as much memory in a Python worker. Does not affect results.
    """

    length: int = 10
    coverage: float = 1.0
    shard_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 < self.coverage <= 1 or self.shard_bytes < 1:
            raise ValueError("limits must be positive, and coverage at most 1")

    def window(self, item_length: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return max(
            1, min(self.length, math.ceil(round(self.coverage * item_length, 9)))
        )


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text``.

    Rows are checked independently on their full text, so document IDs and duplicate rows have no
    effect. Null text has no words, and items without words never match. Duplicate item IDs are
    reported once. Items with a null ID still match but are omitted from ``item_ids``.

    Returns:
        The input with ``n_words``, ``n_hit`` (contaminated word count), ``hit_spans`` (zero-based
        word ranges, end exclusive) and ``item_ids`` (sorted strings).
    """
    temp_col = unused_column_prefix(docs)
    fields = ("n_words", "n_hit", "hit_spans", "item_ids")
    result_df = _with_overlap(docs, temp_col, benchmark_df, thresholds)
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def decontaminate(
    docs: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Replace the :func:`find_contamination` spans in ``text`` with :data:`OMISSION_MARKER`.

    Documents whose fraction of contaminated words exceeds ``max_hit_ratio`` are dropped, since they
    copy test items rather than just quote them. Rows without a match, including those with null or
    empty text, are unchanged.
    """
    temp_col = unused_column_prefix(docs)
    overlap = F.col(temp_col)
    return (
        _with_overlap(docs, temp_col, benchmark_df, thresholds)
        .where(overlap["n_hit"] <= max_hit_ratio * overlap["n_words"])
        .withColumn("text", F.coalesce(overlap["cut_text"], "text"))
        .drop(temp_col)
    )


def _with_overlap(
    docs: DataFrame,
    output_col: str,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds,
) -> DataFrame:
    """Add a column with the overlap across all shards, merged while searching the last shard."""
    spark = docs.sparkSession
    ship_library(spark)
    automaton_bc, hit_dfs = None, []
    for automaton in _build_automata(benchmark_df, thresholds):
        if automaton_bc is not None:
            # Materialize the previous shard's hits so workers can release its automaton.
            hit_dfs.append(materialize(_find_shard_hits(docs, automaton_bc)))
            automaton_bc.destroy()
        automaton_bc = spark.sparkContext.broadcast(automaton)
    steps = ColumnSteps(_with_hits(docs, output_col, hit_dfs))
    return steps.finish(
        **{
            output_col: steps.once(
                _make_search_udf(automaton_bc)(to_valid_utf8("text"), output_col)
            )
        }
    )


def _find_shard_hits(docs: DataFrame, automaton_bc: Broadcast) -> DataFrame:
    """Return the spans and item IDs of documents that match one shard, without their text."""
    steps = ColumnSteps(docs.select("doc_id", "text"))
    return (
        steps.finish(
            found=steps.once(
                _make_search_udf(automaton_bc)(to_valid_utf8("text"), _null_overlap())
            )
        )
        .where("found.n_hit > 0")
        .select(row_key().alias("doc"), "found.hit_spans", "found.item_ids")
    )


def _with_hits(docs: DataFrame, output_col: str, hit_dfs: list[DataFrame]) -> DataFrame:
    """Add a column with each document's merged :func:`_find_shard_hits` output, or null if none."""
    if not hit_dfs:
        return docs.withColumn(output_col, _null_overlap())
    join_key = f"{output_col}_doc"
    aggs = [
        F.flatten(F.collect_set(field)).alias(field)
        for field in ("hit_spans", "item_ids")
    ]
    merged_df = (
        union_all(hit_dfs)
        .groupBy(F.col("doc").alias(join_key))
        .agg(F.struct(*aggs).alias(output_col))
    )
    return look_up(
        docs.withColumn(join_key, row_key()), materialize(merged_df), join_key
    ).drop(join_key)


def _null_overlap() -> Column:
    return F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))


def _build_automata(
    benchmark_df: DataFrame, thresholds: OverlapThresholds
) -> Iterator[SuffixAutomaton]:
    """Yield one automaton per benchmark shard, using enough shards to respect the size limit."""
    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    item_bytes = F.octet_length("text")
    num_shards = 1
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        sizes_df = items_df.groupBy(shard).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_shard_bytes = sizes_df.agg(F.max("bytes")).first()[0] or 0
        if largest_shard_bytes <= thresholds.shard_bytes:
            break
        num_shards = math.ceil(
            num_shards * largest_shard_bytes / thresholds.shard_bytes
        )

    for i in range(num_shards):
        items = [
            (item_id, _words(text))
            for item_id, text in items_df.where(shard == i).collect()
        ]
        yield SuffixAutomaton(
            (item_id, words, thresholds.window(len(words)))
            for item_id, words in items
            if words
        )


def _make_search_udf(automaton_bc: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, previous_hits in batches:
            for chunk in iter_chunks(texts):
                rows = zip(chunk.to_pylist(), previous_hits[: len(chunk)].to_pylist())
                yield pa.array(
                    [_compute_overlap(automaton_bc.value, *row) for row in rows],
                    _OVERLAP_TYPE,
                )
                previous_hits = previous_hits[len(chunk) :]

    return search


def _compute_overlap(
    automaton: SuffixAutomaton, text: str, previous_hits: dict | None
) -> dict:
    words = _words(text)
    windows, item_ids = automaton.search(words)
    if previous_hits:
        windows += [(span["start"], span["end"]) for span in previous_hits["hit_spans"]]
        item_ids.update(previous_hits["item_ids"])

    spans: list[dict[str, int]] = []
    for start, end in sorted(windows):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    return {
        "n_words": len(words),
        "n_hit": sum(span["end"] - span["start"] for span in spans),
        "hit_spans": spans,
        "item_ids": sorted(item_ids - {None}),
        "cut_text": _redact_spans(text, spans) if spans else None,
    }


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _redact_spans(text: str, spans: list[dict[str, int]]) -> str:
    data = text.encode()
    word_offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", data.translate(_NORMALIZATION_TABLE))
    ]
    starts = [0, *(word_offsets[span["end"] - 1][1] for span in spans)]
    ends = [*(word_offsets[span["start"]][0] for span in spans), len(data)]
    return OMISSION_MARKER.join(
        data[start:end].decode() for start, end in zip(starts, ends)
    )

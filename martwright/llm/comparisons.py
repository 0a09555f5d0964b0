"""Near-duplicate detection within candidate groups, split into tiles of bounded size.

Each tile is first screened using only sketches, pruning pairs by estimated similarity. The texts
of the remaining members are then joined in, once each, and pairs are verified on their full
shingle sets. Pairs exist only within a task, which emits just the edges of a spanning forest.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import flatten_to_bytes
from martwright.llm.hyperminhash import (
    NUM_BUCKETS,
    ShingleSets,
    band_keys,
    band_length,
    may_be_similar,
)
from martwright.operators.skew import look_up
from martwright.storage.scratch import Materializer

_PAIR_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        tile_shingles: Mean number of shingles on each side of a tile. Bounds task memory and
            does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 10 <= self.percent <= 100
            or self.tile_shingles < 1
        ):
            raise ValueError("sizes must be positive, and percent from 10 to 100")

    def bands(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH band keys of each sketch. Near-duplicates share at least one key."""
        return band_keys(registers, band_length(self.percent / 100))


def sketches_to_registers(sketches: pa.Array) -> np.ndarray:
    """View a binary column of sketches as a 2D array with one row of registers per sketch."""
    return flatten_to_bytes(sketches)[0].view("<u2").reshape(-1, NUM_BUCKETS)


@dataclass(frozen=True)
class CandidateComparer:
    """Compares candidates using their ``sketch`` and ``text``, both keyed by ``node``."""

    sketches: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig
    store: Materializer

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return edges between labels ``a`` and ``b`` that connect each group's similar members.

        Each member has a ``group``, ``node``, ``n_shingles`` and ``label``. A pair is compared if
        either member has ``asks`` set and their labels differ. If a ``bands`` column is present,
        it must contain the pair's first matching band; otherwise another group handles the pair.
        ``members_df`` is read twice, so it should be materialized.
        """
        screened_df = (
            self._tiles(members_df)
            .join(self.sketches.select("node", "sketch"), "node")
            .groupBy("tile")
            .applyInArrow(
                _with_sorted_input(_screen_candidates, self.similarity),
                "tile long, node long, label long, partners array<long>",
            )
        )
        by_tile = screened_df.join(self.texts.dropDuplicates(["node"]), "node").groupBy(
            "tile"
        )
        return by_tile.applyInArrow(
            _with_sorted_input(_verify_candidates, self.similarity), "a long, b long"
        )

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Split large groups into chunks and pair each query (``asks``) chunk with every chunk."""
        weight = (F.col("n_shingles") + NUM_BUCKETS) / self.similarity.tile_shingles

        def count_chunks(condition: Column) -> Column:
            num_chunks = F.ceil(F.sum(F.when(condition, weight).otherwise(0)))
            return F.least(num_chunks, F.count_if(condition))

        is_query = F.col("asks")
        chunk_counts_df = members_df.groupBy("group").agg(
            count_chunks(is_query).alias("asking"),
            count_chunks(~is_query).alias("others"),
        )
        large_groups_df = self.store(
            chunk_counts_df.filter("greatest(asking, others) > 1")
        )
        chunk_sql = "if(asks, pmod(xxhash64(node), asking), asking + pmod(xxhash64(node), others))"
        partners_sql = "sequence(0, coalesce(if(asks, asking + others, asking), 1) - 1)"
        return (
            look_up(members_df, large_groups_df, "group", spread_by=F.hash("node"))
            .withColumn("chunk", F.expr(f"coalesce({chunk_sql}, 0)"))
            .withColumn("partner", F.explode(F.expr(partners_sql)))
            .selectExpr(
                "xxhash64(group, least(chunk, partner), greatest(chunk, partner)) AS tile",
                "asks AND chunk <= partner AS on_left",
                "chunk >= partner AS on_right",
                *members_df.drop("group", "asks").columns,
            )
        )


def _with_sorted_input(
    func: Callable[[pa.Table, SimilarityConfig], pa.Table], similarity: SimilarityConfig
) -> Callable:
    """Wrap a tile function so that it receives its rows sorted by ``node``.

    Row order determines which of several equivalent edges are emitted. A task retried after
    executor loss must be deterministic, since part of its output may already have been consumed.
    """
    return lambda tile: func(tile.sort_by("node").combine_chunks(), similarity)


def _screen_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return members that may have a near-duplicate. Left-side rows list theirs in ``partners``."""
    registers = sketches_to_registers(tile["sketch"].chunk(0))
    columns = ("node", "label", "n_shingles", "on_left", "on_right")
    nodes, labels, sizes, on_left, on_right = (
        tile[name].to_numpy() for name in columns
    )
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)

    candidates = [np.empty((2, 0), np.intp)]
    batch_size = _PAIR_BATCH_SIZE // (len(right) + 1) + 1
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size, None]
        should_compare = (labels[batch] != labels[right]) & (
            ~on_left[right] | (batch < right)
        )
        rows, cols = np.nonzero(should_compare)
        pairs = np.stack((batch[rows, 0], right[cols]))
        candidates.append(
            pairs[:, may_be_similar(registers, sizes, *pairs, similarity.percent / 100)]
        )
    src, dst = np.concatenate(candidates, axis=1)

    if len(src) and "bands" in tile.column_names:
        band_mask = _is_first_matching_band(
            tile["bands"].chunk(0), similarity.bands(registers), src, dst
        )
        src, dst = src[band_mask], dst[band_mask]

    indices = np.union1d(src, dst)
    offsets = np.append(np.searchsorted(src, indices), len(src)).astype(np.int32)
    partners = pa.ListArray.from_arrays(offsets, nodes[dst])
    return (
        tile.select(["tile", "node", "label"])
        .take(indices)
        .append_column("partners", partners)
    )


def _is_first_matching_band(
    bands: pa.ListArray, keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs whose first matching band is listed in their ``bands``."""
    has_band = np.zeros(keys.shape, bool)
    has_band[bands.value_parent_indices().to_numpy(), bands.flatten().to_numpy()] = True
    mask = np.zeros(len(src), bool)
    for band in reversed(range(keys.shape[1])):
        mask = np.where(keys[src, band] == keys[dst, band], has_band[src, band], mask)
    return mask


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify pairs on their full shingle sets, using union-find to skip those already connected."""
    shingles = ShingleSets.of(tile["text"].chunk(0), similarity.shingle_words)
    node_to_row = {node: row for row, node in enumerate(tile["node"].to_pylist())}
    labels = tile["label"].to_pylist()
    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        while labels[row] in parents:
            labels[row] = parents[labels[row]]
        return labels[row]

    for src, partners in enumerate(tile["partners"]):
        for dst in map(node_to_row.get, partners.values.to_numpy().tolist()):
            if find_root(src) != find_root(dst) and shingles.similar(
                src, dst, similarity.percent
            ):
                parents[find_root(dst)] = find_root(src)
    edges = np.array(list(parents.items()), np.int64).reshape(-1, 2)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

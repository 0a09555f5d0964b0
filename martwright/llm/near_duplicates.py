"""Near-duplicate detection with HyperMinHash.

1. Sketch every document in one scan. Documents with identical shingle sets collapse into one node.
2. Assign nodes that match on a band of registers to the same LSH bucket. Nodes that share no bucket
   are pruned, and their texts are not needed again.
3. Combine buckets with the same minimum node into a star graph and compare each member with the
   center. This takes linear work and connects a near-duplicate cluster of any size.
4. If a star still spans several components, compare the nodes outside the largest one with every
   node they share a bucket with, so that no edge is missed. Only this step can be quadratic; it is
   distributed across tiles, and bucket sizes are never capped.

Each step is materialized in the checkpoint directory, so losing an executor only reruns its tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import row_key, unused_column_prefix
from martwright.llm.comparisons import (
    CandidateComparer,
    SimilarityConfig,
    sketches_to_registers,
)
from martwright.llm.hyperminhash import ShingleSets
from martwright.llm.tasks import with_python_columns
from martwright.operators.components import connected_components
from martwright.operators.skew import filter_by_keys, look_up
from martwright.storage.scratch import Materializer, materialize, workspace


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Near duplicates are grouped transitively into connected components. A component's ID is its
    smallest ``doc_id``, and the rows with that ID are kept. Texts that are null or have no words
    never match. Rows that share an ID are linked only if their texts are, and a component's ID is
    null only if all its document IDs are null. Other columns are ignored.
    """
    return _build_duplicate_groups(docs, similarity).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to a single row.
    """
    key_col = unused_column_prefix(docs)
    doc_counts = (
        _build_duplicate_groups(docs, similarity)
        .groupBy(F.col("doc").alias(key_col), "kept")
        .count()
    )
    kept_col = f"{key_col}_kept"
    duplicates = materialize(
        doc_counts.filter("NOT kept OR count > 1").select(
            key_col, F.col("kept").alias(kept_col)
        )
    )
    flagged = look_up(docs.withColumn(key_col, row_key()), duplicates, key_col)
    result = flagged.filter(F.col(kept_col).isNull())
    if not duplicates.filter(kept_col).isEmpty():
        result = result.union(flagged.filter(kept_col).dropDuplicates([key_col]))
    return result.drop(key_col, kept_col)


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key().alias("doc"), F.col("text").cast("string"))
    with workspace(docs.sparkSession) as checkpoint:
        sketches = checkpoint(_compute_sketches(texts, similarity))
        representative = F.min_by(
            F.struct("node", "doc", "n_shingles", "sketch"), "node"
        )
        nodes = checkpoint(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                representative.alias("copy"),
                F.count("*").alias("n"),
                F.min("doc.doc_id").alias("id"),
            )
            .select("fingerprint", "copy.*", "n", "id")
        )
        labels = _label_connected_components(nodes, texts, similarity, checkpoint)
        members = checkpoint(
            look_up(nodes.select("fingerprint", "node", "n", "id"), labels, "node")
            .filter("n > 1 OR label IS NOT NULL")
            .selectExpr("fingerprint", "coalesce(label, node) AS label", "id")
        )
        component_ids = checkpoint(
            members.groupBy("label").agg(F.min("id").alias("name"))
        )
        assignments = look_up(
            members, component_ids, "label", spread_by=F.hash("fingerprint")
        )
        assignments = checkpoint(assignments.select("fingerprint", "name"))
        return materialize(
            look_up(
                sketches.drop("sketch"),
                assignments,
                "fingerprint",
                spread_by=F.hash("node"),
            )
            .withColumn("component_id", F.coalesce("name", "doc.doc_id"))
            .selectExpr(
                "doc",
                "n_shingles",
                "component_id",
                "doc.doc_id <=> component_id AS kept",
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        matrices = shingle_sets.fingerprints(), shingle_sets.sketches()
        return [
            shingle_sets.sizes,
            *([row.tobytes() for row in matrix] for matrix in matrices),
        ]

    schema = "n_shingles long, fingerprint binary, sketch binary"
    sketches = with_python_columns(texts, F.col("text"), sketch_batch, schema).drop(
        "text"
    )
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _label_connected_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the component ``label`` for every ``node`` that has a near duplicate."""
    stars = checkpoint(
        _build_star_graphs(_bucket_members(nodes, similarity, checkpoint))
    )
    candidates = checkpoint(stars.select("node").distinct())
    sketches = checkpoint(
        filter_by_keys(nodes.select("node", "doc", "sketch"), candidates, "node")
    )
    joined_texts = look_up(texts, sketches.select("doc", "node"), "doc")
    candidate_texts = checkpoint(
        joined_texts.filter("node IS NOT NULL").select("node", "text")
    )
    comparer = CandidateComparer(sketches, candidate_texts, similarity, checkpoint)

    star_members = stars.drop("bands").selectExpr(
        "*", "node AS label", "node = group AS asks"
    )
    labels = connected_components(comparer.links(star_members), checkpoint).toDF(
        "node", "label"
    )
    extra_edges = comparer.links(
        checkpoint(_find_unresolved_members(stars, labels, checkpoint))
    )
    label_mapping = connected_components(extra_edges, checkpoint).toDF(
        "label", "merged"
    )
    relabeled = look_up(labels, label_mapping, "label", spread_by=F.hash("node"))
    new_labels = label_mapping.toDF("node", "label").join(labels, "node", "left_anti")
    updated_labels = relabeled.selectExpr("node", "coalesce(merged, label) AS label")
    return checkpoint(updated_labels.unionByName(new_labels))


def _bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, checkpoint: Materializer
) -> DataFrame:
    """Return the members of each multi-node LSH ``bucket``, with its ``size`` and ``first`` node.

    Almost all buckets are singletons, which one shuffle filters out. Nodes that share a bucket
    within a batch send only one representative to that bucket's window partition, to avoid skew.
    """

    def assign_buckets(sketches: pa.Array) -> list:
        keys = similarity.bands(sketches_to_registers(sketches))
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        weights = np.zeros(keys.size, np.int32)
        weights[first_indices] = counts
        entries = pa.StructArray.from_arrays(
            [weights, keys.ravel()], ["stands_for", "bucket"]
        )
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
        return [pa.ListArray.from_arrays(offsets, entries)]

    schema = "places array<struct<stands_for:int,bucket:long>>"
    bucket_window = Window.partitionBy(
        "bucket", F.expr("if(stands_for = 0, node, NULL)")
    )
    members = checkpoint(
        with_python_columns(nodes, F.col("sketch"), assign_buckets, schema)
        .select("n_shingles", "node", F.inline_outer("places"))
        .withColumn("nodes", F.sum("stands_for").over(bucket_window))
        .filter("stands_for = 0 OR nodes > 1")
        .select("bucket", "node", "n_shingles")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    return look_up(members, checkpoint(buckets), "bucket", spread_by=F.hash("node"))


def _build_star_graphs(members: DataFrame) -> DataFrame:
    """Return one row per star center and node, with the ``bands`` they share with a third node."""
    shared_band = F.expr("if(size > 2 AND node != first, int(bucket & 255), NULL)")
    return members.groupBy(F.col("first").alias("group"), "node", "n_shingles").agg(
        F.collect_list(shared_band).alias("bands")
    )


def _find_unresolved_members(
    stars: DataFrame, labels: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return non-center members that share buckets, in stars where they span several components."""
    labeled = look_up(
        stars.filter("size(bands) > 0"), labels, "node", spread_by=F.hash("group")
    )
    labeled = labeled.withColumn("label", F.coalesce("label", "node"))
    unresolved_stars = checkpoint(
        labeled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            F.count("*").alias("components"),
            F.max_by("label", "count").alias("largest"),
        )
        .filter("components > 1")
        .drop("components")
    )
    return (
        look_up(labeled, unresolved_stars, "group", spread_by=F.hash("node"))
        .filter("largest IS NOT NULL")
        .withColumn("asks", F.col("label") != F.col("largest"))
        .drop("largest")
    )

"""Tests for substring deduplication and the count-min sketch."""

from random import Random

import numpy as np
import pytest

from martwright.llm.count_min import CountMinConfig
from martwright.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import column, frame, random_words, make_documents_df
from tests.shop import sort_nulls_last


@pytest.mark.parametrize(
    ("window", "bytes_per_cell"),
    [(1, 2), (5, 0.1), (8, 2), (5, 1e9)],
    ids=["single_words", "wide_sketch", "usual_sketch", "full_sketch"],
)
def test_deduplication_matches_brute_force(spark, window, bytes_per_cell):
    rng = Random(window)
    vocabulary = ["a", "A", "é", "x" * 9, "x" * 40, "b\u00a0c"][
        : 6 if window < 8 else 3
    ]
    documents = [
        (
            rng.choice([None, *range(-5, 100)]),
            rng.choice(" \t\n\v\f\r").join(
                rng.choices(vocabulary, k=rng.randrange(40))
            ),
        )
        for _ in range(150)
    ]
    documents += [*documents[:5], (3, None)]
    result_df = remove_repeated_passages(
        frame(spark, documents), window, 2000, bytes_per_cell
    )
    actual = [(row.doc_id, brute_force.words(row.text)) for row in result_df.collect()]
    assert sort_nulls_last(actual) == sort_nulls_last(
        brute_force.kept_words(documents, window)
    )


def test_removes_duplicates_of_at_least_50_words_and_preserves_whitespace(spark):
    shared_words = random_words(Random(1), 50)
    passage = " ".join(shared_words)
    short_passage = " ".join(shared_words[1:])
    texts = [
        f"{passage} {passage}",
        f" Top\n\n{passage}\n End\t.",
        f"x {short_passage} y",
        passage,
        None,
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["text"].to_pylist() == [
        texts[0],
        " Top\n\nEnd\t.",
        texts[2],
        "",
        None,
    ]
    assert result["n_removed"].to_pylist() == [0, 50, 0, 50, 0]
    assert result["n_words"].to_pylist() == [100, 53, 51, 50, 0]


def test_windows_are_matched_against_original_text(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, ["a b", "x a b y", "b y", "x y"]), window=2
    )
    assert column(result_df, "text") == ["a b", "x y", "", "x y"]


def test_all_three_passes_share_one_text_shuffle(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, ["a b", "a b"]).repartition(2), window=2
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_merged_sketches_have_no_false_negatives_and_few_false_positives(spark):
    count_min = CountMinConfig(width=20_000)
    partitions = [
        np.arange(start, start + 1100, dtype=np.uint64) for start in (0, 1000)
    ]
    cells = [
        (partition_id, int(cell), int(count))
        for partition_id, keys in enumerate(partitions)
        for cell, count in zip(*count_min.sketch(keys))
    ]
    frequent_cells_df = count_min.cells_reaching(
        spark.createDataFrame(cells, ["part", "cell", "count"]), 2
    )
    is_candidate = count_min.may_reach(
        partitions[0], frequent_cells_df.filter("part = 0").toArrow()["cell"].to_numpy()
    )
    assert is_candidate[1000:].all() and is_candidate[:1000].mean() < 0.03

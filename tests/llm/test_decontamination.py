"""Tests for benchmark decontamination and the suffix automaton."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.decontamination import (
    OverlapThresholds,
    decontaminate,
    find_contamination,
)
from martwright.llm.suffix_automaton import SuffixAutomaton
from martwright.operators.skew import BROADCAST_BYTES_OPTION
from tests.llm import brute_force
from tests.llm.corpus import frame, make_documents_df, generate_prose
from tests.shop import rows

WORDS = st.sampled_from([b"a", b"b", b"c"])


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    items=st.lists(
        st.tuples(st.lists(WORDS, min_size=1), st.integers(1, 5)), max_size=5
    ),
    text=st.lists(WORDS, max_size=30),
)
def test_automaton_finds_all_matching_spans_and_item_ids(items, text):
    items = [
        (item_id, words, min(size, len(words)))
        for item_id, (words, size) in enumerate(items)
    ]
    expected = {
        (start, start + size, item_id)
        for item_id, words, size in items
        for start, window in enumerate(brute_force.ngrams(text, size))
        if window in brute_force.ngrams(words, size)
    }
    spans, item_ids = SuffixAutomaton(items).search(text)
    assert set(spans) == {match[:2] for match in expected}
    assert item_ids == {match[2] for match in expected}


@pytest.mark.parametrize(
    "limits",
    [
        OverlapThresholds(length=5),
        OverlapThresholds(length=6, coverage=0.6, shard_bytes=120),
    ],
    ids=["one_automaton", "several_shards"],
)
def test_hits_match_brute_force(spark, limits):
    rng = Random(1)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbÉé") + rng.choice(" _,\0") for _ in range(n_words)
        )

    items = [
        (rng.choice([None, *range(8, 14)]), random_text(rng.randint(3, 12)))
        for _ in range(12)
    ]
    items += [(1, None), (2, "..."), items[0]]
    texts = [None, "", *(random_text(rng.randrange(60)) for _ in range(60))]
    result_df = find_contamination(
        make_documents_df(spark, texts), frame(spark, items, "item_id"), limits
    )
    for row in result_df.collect():
        hit_positions, item_ids = brute_force.overlap(row.text, items, limits.window)
        assert {
            i for start, end in row.hit_spans for i in range(start, end)
        } == hit_positions
        assert (row.n_hit, row.item_ids) == (len(hit_positions), item_ids)


def test_removes_quotes_and_drops_copies_without_creating_new_matches(spark):
    item_text = generate_prose(1, sentences=2)
    clean_text = generate_prose(2)
    benchmark_df = frame(spark, [(1, item_text), (2, "left right")], "item_id")
    texts = [
        f"{clean_text} left ({item_text.encode().upper().decode()}) right",
        item_text,
        clean_text,
    ]
    cleaned_df = decontaminate(make_documents_df(spark, [*texts, None]), benchmark_df)
    assert rows(cleaned_df) == [
        (0, f"{clean_text} left (….) right"),
        (2, clean_text),
        (3, None),
    ]
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["a b"]), frame(spark, [], "item_id")
    )
    assert rows(result_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]


@pytest.mark.parametrize("limit", ["0", "100000"], ids=["shuffled", "broadcast"])
def test_sharded_search_materializes_only_hits(spark, set_option, limit):
    set_option(BROADCAST_BYTES_OPTION, limit)
    items = [("1", "a b c"), ("2", "c d e"), ("3", "f g h"), ("4", "i j k")]
    contaminated = "x a b c d e x f g h x i j k"
    documents = [
        (1, contaminated),
        (1, contaminated),
        (1, "clean"),
        (None, contaminated),
        (2, None),
    ]
    result_df = find_contamination(
        frame(spark, documents).selectExpr("*", "7 AS _wanted"),
        spark.createDataFrame(items, "item_id string, text string"),
        OverlapThresholds(shard_bytes=8),
    )

    actual = [
        (row.text, row.n_hit, row.item_ids, row["_wanted"])
        for row in result_df.collect()
    ]
    assert actual.count((contaminated, 11, ["1", "2", "3", "4"], 7)) == 3
    assert (
        len(actual) == 5
        and ("clean", 0, [], 7) in actual
        and (None, 0, [], 7) in actual
    )
    materialized_df = spark.read.parquet(*result_df.inputFiles())
    assert materialized_df.count() == 2 and "text" not in materialized_df.columns

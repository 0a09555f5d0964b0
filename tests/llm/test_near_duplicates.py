"""Tests for near-duplicate detection and HyperMinHash sketches."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import hyperminhash
from martwright.llm.comparisons import SimilarityConfig
from martwright.llm.hyperminhash import ShingleSets
from martwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from martwright.operators.skew import BROADCAST_BYTES_OPTION, HOT_KEY_ROWS_OPTION
from tests.llm import brute_force
from tests.llm.corpus import frame, random_words, make_documents_df, generate_prose
from tests.shop import rows


def near_threshold_texts() -> list[str | None]:
    """Return texts on both sides of the similarity threshold, so one edge can change a component."""
    rng = Random(1)
    texts = [None, "", " ", "one", "ONE", "É", "é", "a b", "a  b\n"]
    for n_copies in (80, 6, 3, 2):
        original = random_words(rng, 60)
        for _ in range(n_copies):
            edits = dict(
                zip(rng.sample(range(60), rng.randint(1, 4)), rng.choices("xy", k=4))
            )
            texts.append(
                " ".join(edits.get(i, word) for i, word in enumerate(original))
            )
    chain_words = random_words(rng, 150)
    texts += [" ".join(chain_words[start : start + 46]) for start in range(0, 100, 5)]
    texts += [" ".join(chain_words[:size]) for size in (5, 6, 9, 11)]
    texts += rng.choices(texts, k=20)
    return rng.sample(texts, len(texts))


def sets_with_overlap(pairs: int, shared: int, own: int) -> ShingleSets:
    texts = [
        " ".join(f"{pair}.{word}" for word in range(start, start + shared + own))
        for pair in range(pairs)
        for start in (0, own)
    ]
    return ShingleSets.of(pa.array(texts), 1)


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["whole_groups", "tiles_and_salted_joins"]
)
def test_connected_components_match_brute_force(spark, set_option, is_large):
    if is_large:
        set_option(BROADCAST_BYTES_OPTION, "0")
        set_option(HOT_KEY_ROWS_OPTION, "40")
    texts = near_threshold_texts()
    config = SimilarityConfig(
        shingle_words=2, tile_shingles=2000 if is_large else 10**6
    )
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text, 2)),
            component_id,
            component_id == doc_id,
        )
        for doc_id, (text, component_id) in enumerate(
            zip(texts, brute_force.components(texts, 2))
        )
    ]
    assert (
        rows(group_near_duplicates(make_documents_df(spark, texts), config)) == expected
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    documents = [
        (7, text_a),
        (7, text_a),
        (9, f"{text_a} More"),
        (None, text_a),
        (7, text_b),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, [*documents, (1, None), (2, None)])
    )
    assert set(rows(deduplicated_df)) == {
        (1, None),
        (2, None),
        (7, text_a),
        (7, text_b),
        (None, text_c),
    }
    assert deduplicated_df.count() == 5


@pytest.mark.parametrize("own", [1, 2, 10, 100])
def test_lsh_bands_and_estimates_have_no_false_negatives_at_threshold(own):
    sets = sets_with_overlap(pairs=int(2000 / own**0.5), shared=8 * own, own=own)
    registers = sets.sketches()
    left = np.arange(0, len(sets.sizes), 2)
    bands = SimilarityConfig().bands(registers)
    assert (bands[left] == bands[left + 1]).any(axis=1).all()
    assert hyperminhash.may_be_similar(registers, sets.sizes, left, left + 1, 0.8).all()
    assert sets.similar(0, 1, 80) and not sets.similar(0, 1, 81)


def test_jaccard_estimates_are_unbiased_and_prune_dissimilar_pairs():
    sets = sets_with_overlap(pairs=100, shared=600, own=300)
    registers = sets.sketches()
    left = np.arange(0, 200, 2)
    right = np.arange(1, 200, 2)
    sizes = sets.sizes[left], sets.sizes[right]
    estimates = hyperminhash.estimate_jaccard(registers[left], registers[right], *sizes)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert not hyperminhash.may_be_similar(
        registers, sets.sizes, left, right, 0.8
    ).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    sets = sets_with_overlap(pairs=100, shared=0, own=1000)
    left, right = np.triu_indices(200, 1)
    registers = sets.sketches()
    observed = (
        ((registers[left] == registers[right]) & (registers[left] > 0))
        .sum(axis=1)
        .mean()
    )
    (expected,) = hyperminhash.expected_collisions(sets.sizes[:1], sets.sizes[:1])
    assert observed == pytest.approx(expected, rel=0.1)

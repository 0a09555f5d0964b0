"""Tests for PII detection and masking. All names, numbers and addresses are fictional."""

from random import Random

import numpy as np
import pytest

from martwright.llm.pii import STRICT_KINDS, find_pii, fit_pii_model, mask_pii
from martwright.llm.weak_supervision import LabelModel, SpanClassifier
from tests.llm import brute_force
from tests.llm.corpus import column, make_documents_df, generate_prose

# Braces mark the PII span; each '#' is replaced with a random digit.
PII_TEMPLATES = (
    "please call {(2##) 555-####} after six",
    "her ssn is {1#1-#1-###1} on the form",
    "he was born on {19##-04-1#} in town",
    "pay to account {7#########} by friday",
    "send it to {DE89 3704 0044 0532 0130 00} today",
    "write to {ann# [at] example [dot] com} soon",
    "she lives at {1## Maple Street} now",
    "the client {2001:db8::##:1} logged in",
    "we met {Dr. Okafor} there",
    "then {Maria Garcia} said no",
    "dear {John Zwerg} thank you",
)
NON_PII_TEMPLATES = (
    "your order 4############### has shipped",
    "it was updated 20##-04-1# at noon",
    "about 1####### people came",
    "part 9##-##-#### is in stock",
    "at 1#:3#:0#:1# the tape ends",
    "they flew to New York and the Golden Gate",
    "she works at Johnson University",
    "see chapter 1# Linear Models",
)


def sentences(seed: int, count: int) -> list[tuple[str, list[tuple[int, int]]]]:
    rng, examples = Random(seed), []
    for template in rng.choices(PII_TEMPLATES + NON_PII_TEMPLATES, k=count):
        annotated = "".join(
            rng.choice("0123456789") if char == "#" else char for char in template
        )
        spans = (
            [(annotated.index("{"), annotated.index("}") - 1)]
            if "{" in annotated
            else []
        )
        examples.append((annotated.replace("{", "").replace("}", ""), spans))
    return [
        example
        for example in examples
        if not brute_force.strict_personal_data(example[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for text, _ in sentences(1, 1500)]
    return fit_pii_model(make_documents_df(spark, texts), max_training_spans=300)


def test_high_precision_and_recall_on_held_out_sentences(model):
    examples = list(enumerate(sentences(2, 500)))
    expected = {(i, *span) for i, (_, spans) in examples for span in spans}
    predicted = {
        (i, *span[1:3]) for i, (text, _) in examples for span in model.spans(text)
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_strict_spans_match_brute_force(spark, model):
    rng = Random(1)
    fragments = [
        *"..@+ -()a😀٣",
        "255",
        "256",
        "007",
        "1.2",
        "4111 1111",
        "1111 1111",
        "b.c",
        "x" * 40,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111-1111-1111-1111",
        None,
    ]
    spans_per_doc = column(find_pii(make_documents_df(spark, texts), model), "pii")
    strict_spans = [
        [span[:3] for span in spans if span.kind in STRICT_KINDS]
        for spans in spans_per_doc
    ]
    assert strict_spans == [brute_force.strict_personal_data(text) for text in texts]


def test_masks_all_strict_spans_and_preserves_clean_text(spark, model):
    texts = ["é ann@example.com, Mr. Tom Smith", "order 1.2.3.5 4111 1111 1111 1111"]
    texts += [generate_prose(1), None]
    masked = column(mask_pii(make_documents_df(spark, texts), model), "text")
    assert masked[0] == "é [EMAIL], [PERSON_NAME]" and masked[2:] == texts[2:]
    assert not any(char.isdigit() for char in masked[1])


def test_expectation_maximization_identifies_uninformative_labeler():
    rng = np.random.default_rng(1)
    labels = rng.choice([-1, 1], (20_000, 1), p=[0.7, 0.3])
    is_correct = rng.random((20_000, 4)) < [0.95, 0.9, 0.8, 0.5]
    votes = np.where(is_correct, labels, -labels) * (rng.random((20_000, 4)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(patterns, np.zeros(len(patterns), bool), counts)

    _, vote_log_odds = label_model.log_odds()
    weights = vote_log_odds[:, 2] - vote_log_odds[:, 0]
    assert list(np.argsort(-weights)) == [0, 1, 2, 3] and weights[3] < 0.1 * weights[0]
    predicted = label_model.posterior(votes, np.zeros(len(votes), bool)) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (predicted == (labels[:, 0] > 0)).mean() > (
        majority_vote == (labels[:, 0] > 0)
    ).mean() + 0.03


def test_classifier_learns_features_not_used_by_labelers():
    votes = np.repeat([[1, 1], [-1, 0]], 200, axis=0)
    features = np.repeat([[1, 2, 3], [4, 5, 6]], 200, axis=0)
    is_certain = np.zeros(400, bool)
    label_model = LabelModel.fit(votes, is_certain, np.ones(400))
    classifier = SpanClassifier.fit(label_model, votes, is_certain, features)
    positive_score, negative_score = classifier.score(
        np.zeros((2, 2), int), features[[0, -1]]
    )
    assert positive_score > negative_score

"""Tests for the quality rules. The low-quality sample lines are synthetic."""

from random import Random

from martwright.llm.quality import assess_quality, filter_by_quality
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, generate_prose
from tests.shop import rows

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINES = {
    "Home | Products | About us | Contact.": "navigation",
    "Start » Garden » Tools": "navigation",
    "  « Back to top »": "navigation",
    "This site uses cookies to serve you better.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "Posted in news": "punctuation",
    "word " * 30: "punctuation",
    "Buy### now$$$ while*** it lasts.": "punctuation",
    "WOW!! SO!! GOOD!!": "punctuation",
    "She said “it is over.”\r": None,
    "Yes.": None,
    "Up 5% & more.": None,
    "これは文です。": None,
    "We went home, and then we read more.": None,
    f"{generate_prose(1)} Its privacy policy was the subject of the trial.": None,
    f"{generate_prose(2)} And this was cut off in the mid": None,
    " \t": None,
}


def test_quality_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = [*"aab#<é😀", "Aa", "BB", "\u00a0", "\x1c", *"     \n\n\t\r\v\f"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice((4, 40, 400)))) for _ in range(200)
    ]
    texts += [None, "", "a a a a", "a b c\na b c\n\n\na b c"]
    actual = rows(assess_quality(make_documents_df(spark, texts)), "doc_id", *MEASURES)
    assert [row[1:] for row in actual] == [
        brute_force.quality_measures(text) for text in texts
    ]


def test_lines_are_flagged_by_expected_rule(spark):
    rules = ("navigation", "boilerplate", "punctuation")
    actual = {
        row.text: next((rule for rule in rules if row[f"n_{rule}_lines"]), None)
        for row in assess_quality(make_documents_df(spark, LINES)).collect()
    }
    assert actual == LINES


def test_cleans_documents_before_filtering_and_rejects_excessive_text_loss(spark):
    body = f"{generate_prose(1)}\n\n{generate_prose(2)}"
    fifty_words = generate_prose(3, sentences=5)
    menu = " | ".join(generate_prose(4).split())
    texts = [
        f"Home | Shop | Cart\n{body}\nAll rights reserved.",
        f"{fifty_words}\n{menu}",
        fifty_words,
        fifty_words.partition(" ")[2],
        f"{body}\n{body}",
        None,
    ]
    docs_df = make_documents_df(spark, texts)
    reasons = [
        reason for _, reason in rows(assess_quality(docs_df), "doc_id", "rejected_as")
    ]
    assert reasons == [None, "lost_lines", None, "too_short", "repetitive", "too_short"]
    assert rows(filter_by_quality(docs_df)) == [(0, body), (2, fifty_words)]

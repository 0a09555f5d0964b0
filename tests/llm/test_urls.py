"""Tests for URL filtering. All URLs are synthetic."""

import re
from random import Random

from martwright.llm.queries import SITE_RULES
from martwright.llm.urls import UrlVocabulary, filter_urls


def run_url_filter(spark, urls, **options) -> dict:
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return {row.url: row for row in filter_urls(urls_df, **options).collect()}


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/xxx?q#f": (
            "a.example.net",
            "/en/xxx",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/://org/": (
            "example.com",
            "/de/://org/",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://É.planet/\n": ("É.planet", "/\n", None, "allow"),
        "xxx.net/": ("", "", None, "block"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, cases, rules=SITE_RULES)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in actual.items()
    } == cases


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "https://example.com/VIAGRA100": "block",
        "https://example.com/?q=%78xx": "block",
        "https://free-bets.example.com/": "block",
        "https://example.com/casino/casino/casino": "allow",
        "https://example.com/buy-cheap": "allow",
        "https://essex.example.com/alphabets/spills/maxxx": "allow",
    }
    assert {
        url: row.verdict for url, row in run_url_filter(spark, cases).items()
    } == cases


def test_soft_terms_match_per_term_regex_search(spark):
    rng = Random(1)
    weights = {"a": 1, "ab": 2, "b-a": 3, "bab": 4}
    urls = ["".join(rng.choices("aabb-é1", k=12)) for _ in range(300)]
    for url, row in run_url_filter(
        spark, urls, vocabulary=UrlVocabulary([], weights)
    ).items():
        expected = [
            term for term in weights if re.search(f"(?<![abé]){term}(?![abé])", url)
        ]
        assert (row.soft_terms, row.soft_weight) == (
            expected,
            sum(map(weights.get, expected)),
        )

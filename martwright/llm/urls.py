"""URL filtering with allow/block rules for known sites and a weighted term blocklist for the rest.

An Aho-Corasick automaton matches all terms in a single pass over each URL, regardless of
vocabulary size. Filtering needs no shuffle, and only the URL column is serialized to Python.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    ColumnSteps,
    ascii_lower,
    null_to_empty,
    to_valid_utf8,
)
from martwright.llm.tasks import with_python_columns

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TERM_MATCH_SCHEMA = "strict_terms array<string>, soft_terms array<string>, n_term_hits long, soft_weight long"


@dataclass(frozen=True)
class SiteRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, scoped to a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase blocklist terms and the thresholds for blocking a URL.

    Attributes:
        strict: terms that block a URL on a single match.
        soft: a mapping of term to weight. Repeated matches of a term count once.
        min_soft_terms: the minimum number of distinct soft terms required to block a URL.
        min_soft_weight: the minimum total weight those terms must also reach.
    """

    strict: Sequence[str]
    soft: Mapping[str, int]
    min_soft_terms: int = 2
    min_soft_weight: int = 4


# Terms typical of adult, gambling, pharma spam, piracy and advertising sites. Soft terms have
# weight 3 if rarely benign, 2 if often benign and 1 if only a signal alongside other terms.
BLOCKLIST_VOCABULARY = UrlVocabulary(
    strict="cialis hentai keygen milf onlinecasino porn porno viagra warez xxx".split(),
    soft={
        **dict.fromkeys(
            "adult bets betting casino escorts jackpot nude pills spam".split(), 3
        ),
        **dict.fromkeys(
            "ads bet crack dating erotic escort loans payday pharmacy".split(), 2
        ),
        **dict.fromkeys(
            "poker replica roulette sex slots torrent track tracker webcam".split(), 2
        ),
        **dict.fromkeys(
            "bonus buy cheap click farm free girls hot live promo win x".split(), 1
        ),
    },
)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = BLOCKLIST_VOCABULARY,
) -> DataFrame:
    """Add an allow/block verdict and match details for each row's ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the vocabulary is applied. Terms are matched against the full percent-decoded, lowercased URL
    and must not be adjacent to a letter, which avoids false positives such as ``essex``.

    Rows are evaluated independently. A null URL, or one without ``://``, has an empty host and path
    and matches no rule. A null URL also matches no terms, so it is allowed.

    Returns:
        The input with ``host``, ``path``, ``rule`` (or null), ``strict_terms`` and ``soft_terms``
        (distinct and sorted), ``n_term_hits`` (including repeats), ``soft_weight`` and ``verdict``.
    """
    strict = frozenset(vocabulary.strict)
    soft = dict(vocabulary.soft)
    automaton = ahocorasick.Automaton()
    for term in strict | soft.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def score_url(url: str) -> tuple[list[str], list[str], int, int]:
        hits = _count_whole_word_matches(automaton, unquote(url).lower())
        soft_hits = sorted(hits.keys() - strict)
        return (
            sorted(hits.keys() & strict),
            soft_hits,
            hits.total(),
            sum(map(soft.get, soft_hits)),
        )

    def score_urls(urls: pa.Array) -> list[tuple]:
        return list(zip(*map(score_url, urls.to_pylist())))

    steps = ColumnSteps(
        with_python_columns(pages, to_valid_utf8("url"), score_urls, _TERM_MATCH_SCHEMA)
    )
    host = steps.once(
        ascii_lower(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1))
    )
    path = steps.once(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2))
    rule = steps.once(_longest_matching_rule(host, path, rules))
    blocked_by_terms = (F.size("strict_terms") > 0) | (
        (F.size("soft_terms") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )
    verdict = F.coalesce(
        rule["verdict"], F.when(blocked_by_terms, "block").otherwise("allow")
    )
    return steps.finish(host=host, path=path, rule=rule["name"], verdict=verdict)


def _count_whole_word_matches(
    automaton: ahocorasick.Automaton, url: str
) -> Counter[str]:
    padded = f" {url} "
    return Counter(
        term
        for end_index, term in (automaton.iter(padded) if len(automaton) else ())
        if not padded[end_index - len(term)].isalpha()
        and not padded[end_index + 1].isalpha()
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name:string,verdict:string>")
    )

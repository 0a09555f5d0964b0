"""License detection by sentence matching (based on German, Manabe and Inoue, ASE 2010).

Each text is split into sentences, each sentence is mapped to the ID of the catalog pattern it
matches, and the rules are matched against that ID sequence. Matching therefore ignores line wraps,
comment markers and case, but is sensitive to missing or reordered clauses. It runs as a single
scan using built-in expressions, with no shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import ColumnSteps, null_to_empty
from martwright.llm.license_catalog import (
    CATEGORIES,
    COMMON_LICENSES,
    LicenseCatalog,
    LicenseRule,
)

# Word prefixes used to prefilter texts and sentences. Every catalog sentence contains one.
LEGAL_KEYWORD_PATTERN = (
    r"licen[sc]|copyright|rights|permission|software|redistribut|under\b|terms|governed"
)

# Closing punctuation, a line with no words, or a new line starting with a typical notice prefix.
_SENTENCE_BOUNDARY = (
    r"""(?<!\b[vV])[.!?]["')\]]{0,3}\s"""
    r"|\n[^\p{L}\p{N}\n]*+(?:\n|(?=Copyright|SPDX|Licen[sc]ed|Released|Permission|This |All ))"
)
_UNMATCHED_SENTENCE_ID = "-"


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES, max_gap: int = 1
) -> DataFrame:
    """Annotate each document with the licenses detected in its text.

    Each row's full text is scanned independently, regardless of IDs or duplicate rows. Null or
    empty text has no licenses. If several rules match from the same sentence, the longest wins.

    Args:
        docs: DataFrame with a ``text`` column.
        catalog: Sentence patterns and license rules to match.
        max_gap: Maximum number of unmatched sentences between consecutive sentences of a rule.

    Returns:
        The input with ``license_sentences`` (matched sentence IDs, in order), ``licenses``
        (distinct, in order) and ``license_category``. The category is the most restrictive one
        found, ``unknown`` if license sentences match but no complete rule does, or else ``none``.
    """
    rules = sorted(catalog.rules, key=lambda rule: -len(rule.sentences))
    patterns = {rule: _sequence_pattern(rule, max_gap) for rule in rules}

    def get_sentence_id(sentence: Column) -> Column:
        sentence_id = F.when(sentence.isNull(), _UNMATCHED_SENTENCE_ID)
        for name, pattern in catalog.sentences.items():
            sentence_id = sentence_id.when(sentence.rlike(f" (?:{pattern}) "), name)
        return sentence_id.otherwise(_UNMATCHED_SENTENCE_ID)

    def get_rule_index(sequence: Column) -> Column:
        matches = [sequence.rlike(f"^{pattern}$") for pattern in patterns.values()]
        return F.array_position(F.array(matches), True).cast("int")

    def get_rule_values(field: str, indices: Column) -> Column:
        values = F.lit([getattr(rule, field) for rule in patterns])
        return F.array_distinct(F.transform(indices, lambda i: F.element_at(values, i)))

    steps = ColumnSteps(docs)
    text = null_to_empty("text")
    sentences = F.split(
        F.when(_has_legal_keyword(text), text).otherwise(""), _SENTENCE_BOUNDARY
    )
    sentence_ids = steps.once(
        F.transform(F.transform(sentences, _normalize), get_sentence_id)
    )
    any_rule_pattern = rf"(?<!\S)(?:{'|'.join(patterns.values())})(?!\S)"
    sequences = F.regexp_extract_all(
        F.array_join(sentence_ids, " "), F.lit(any_rule_pattern), 0
    )
    rule_indices = steps.once(F.transform(sequences, get_rule_index))

    matched_ids = F.array_remove(sentence_ids, _UNMATCHED_SENTENCE_ID)
    strictest = F.get(
        F.array_intersect(
            F.lit(list(CATEGORIES)), get_rule_values("category", rule_indices)
        ),
        0,
    )
    fallback = F.when(F.size(matched_ids) > 0, "unknown").otherwise("none")
    return steps.finish(
        license_sentences=matched_ids,
        licenses=get_rule_values("license", rule_indices),
        license_category=F.coalesce(strictest, fallback),
    )


def _has_legal_keyword(text: Column) -> Column:
    return text.rlike(rf"(?<!\w)(?i:{LEGAL_KEYWORD_PATTERN})")


def _normalize(sentence: Column) -> Column:
    """Normalize a sentence to space-padded lowercase words, or null if it has no legal keyword."""
    normalized = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    padded = F.concat(
        F.lit(" "), F.regexp_replace(normalized, r"(?<!\d)\.|\.(?!\d)", " "), F.lit(" ")
    )
    return F.when(
        _has_legal_keyword(sentence), F.regexp_replace(padded, r"[^\p{L}\p{N}.]+", " ")
    )


def _sequence_pattern(rule: LicenseRule, max_gap: int) -> str:
    return f"(?: {_UNMATCHED_SENTENCE_ID}){{0,{max_gap}}} ".join(
        map(re.escape, rule.sentences)
    )

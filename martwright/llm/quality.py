"""Quality filtering: drop low-quality lines, then assess each document and how much was removed.

All rules are row-level built-in expressions, so a corpus is processed in one scan with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import ColumnSteps, null_to_empty

# In Java regexes, whitespace is the space and the control characters from tab to carriage return.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]{0,3}"""
_REPEATED_PUNCTUATION = r"[!?]{2,}"
_MENU_SEPARATOR = r"\s[|»›>·•/]\s"

# Lowercase link and button labels. A line containing only a label is classified as navigation.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Lowercase phrases found in banners and footers.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "política de privacidad",
    "politique de confidentialité",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        fragment_chars: lines up to this length must end in terminal punctuation. Longer lines may
            have been truncated, so they only need to contain a sentence ending.
        max_symbol_percent: maximum percentage of symbols in a line. Two are always allowed.
        phrase_chars: a line is dropped if menu separators or repeated punctuation such as ``!!``
            split it into segments of at most this mean length.
        notice_chars: maximum length of a boilerplate line. Longer lines are assumed to only
            mention the phrase.
        max_lost_percent: maximum percentage of a document's characters that cleaning may remove.
        min_words: minimum word count of a document before cleaning.
        max_repeat_percent: maximum percentage of a document's words in repeated trigrams.
    """

    fragment_chars: int = 60
    max_symbol_percent: int = 10
    phrase_chars: int = 25
    notice_chars: int = 200
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and verdict to every document.

    Each row is evaluated independently on its full text, so ids and duplicate rows have no effect.
    Null text is treated as empty and rejected as too short. Blank lines are never removed.

    Returns:
        The input with these columns added:

        * ``clean_text``, the lines that passed; ``lost_chars``, the total length of removed lines;
          and removed line counts per rule, as ``n_navigation_lines``, ``n_boilerplate_lines`` and
          ``n_punctuation_lines``;
        * metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
          (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in trigrams
          that occur more than once) and ``base_failed`` (too short or too repetitive);
        * ``rejected_as``, the first rejection reason or null, and ``kept``.
    """
    steps = ColumnSteps(docs)
    return steps.finish(**_build_quality_columns(steps, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with the cleaned text as ``text``."""
    steps = ColumnSteps(docs)
    columns = _build_quality_columns(steps, rules)
    return steps.finish(text=F.when(columns["kept"], columns["clean_text"])).dropna(
        subset="text"
    )


def _build_quality_columns(
    steps: ColumnSteps, rules: QualityRules
) -> dict[str, Column]:
    text = null_to_empty("text")
    lines = steps.once(
        F.transform(
            F.split(text, "\n"),
            lambda line: F.struct(
                line.alias("text"), _first_failed_line_rule(line, rules).alias("fault")
            ),
        )
    )
    failed_lines = steps.once(F.filter(lines, lambda line: line["fault"].isNotNull()))
    passed_lines = F.filter(lines, lambda line: line["fault"].isNull())
    lost_chars = F.length(F.array_join(failed_lines["text"], "")).cast("long")

    def count_failures(rule: str) -> Column:
        return _array_size(F.filter(failed_lines, lambda line: line["fault"] == rule))

    non_blank_lines = steps.once(
        F.filter(lines["text"], lambda line: line.rlike(_WORD))
    )
    words = steps.once(F.regexp_extract_all(text, F.lit(_WORD), 0))
    n_repeat_words = steps.once(_count_repeated_words(steps, words))
    is_too_short = _array_size(words) < rules.min_words
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * _array_size(words)
    rejection_reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            100 * lost_chars > rules.max_lost_percent * F.length(text).cast("long"),
            "lost_lines",
        )
    )
    return {
        "clean_text": F.array_join(passed_lines["text"], "\n"),
        "lost_chars": lost_chars,
        "n_navigation_lines": count_failures("navigation"),
        "n_boilerplate_lines": count_failures("boilerplate"),
        "n_punctuation_lines": count_failures("punctuation"),
        "n_words": _array_size(words),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _count_matches(text, _SYMBOL),
        "n_dup_lines": _array_size(non_blank_lines)
        - _array_size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": is_too_short | is_repetitive,
        "rejected_as": rejection_reason,
        "kept": rejection_reason.isNull(),
    }


def _first_failed_line_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes."""
    length = F.length(line).cast("long")

    def has_dense_matches(pattern: str) -> Column:
        return _count_matches(line, pattern) >= F.greatest(
            F.lit(2), length / rules.phrase_chars - 1
        )

    label_only_pattern = rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})[^\w.]*+$"
    is_navigation = has_dense_matches(_MENU_SEPARATOR) | line.rlike(label_only_pattern)
    boilerplate_pattern = rf"(?<!\w)(?iu:{'|'.join(BOILERPLATE_PHRASES)})"
    is_boilerplate = (length <= rules.notice_chars) & line.rlike(boilerplate_pattern)
    is_fragment = ~line.rlike(rf"(?s)^.*{_SENTENCE_END}\s*+$") & (
        (length <= rules.fragment_chars) | ~line.rlike(rf"{_SENTENCE_END}\s|。")
    )
    max_symbols = F.greatest(F.lit(2), length * rules.max_symbol_percent / 100)
    has_bad_punctuation = (
        is_fragment
        | (_count_matches(line, _SYMBOL) > max_symbols)
        | has_dense_matches(_REPEATED_PUNCTUATION)
    )
    return (
        F.when(~line.rlike(_WORD), None)
        .when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _count_repeated_words(steps: ColumnSteps, words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent. Each trigram is first packed into a long, with its
    hash in the high 32 bits and its position in the low 32 bits. Trigrams that share a hash are
    then sorted by their words, so hash collisions do not affect the count.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(3)]

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        sorted_values = steps.once(F.sort_array(values))
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    def pack_trigram(_: Column, position: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(position)).cast("long"), 32).bitwiseOR(
            position
        )

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array(*get_trigram(position)).alias("words"), position.alias("position")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed_trigrams = F.transform(first_words, pack_trigram)
    candidates = find_duplicates(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = find_duplicates(
        F.transform(candidates, unpack_trigram), lambda t: t.words
    )
    covered_positions = F.transform(
        duplicates, lambda t: F.sequence(t.position, t.position + 2)
    )
    return _array_size(F.array_distinct(F.flatten(covered_positions)))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")

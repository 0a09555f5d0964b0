"""Brute-force reference implementations used to verify the operators."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import Document


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ngrams(values: list, size: int) -> list[tuple]:
    return [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]


def kept_words(
    documents: list[Document], size: int
) -> list[tuple[int | None, list[str]]]:
    def rank(doc_id: int | None) -> float:
        return math.inf if doc_id is None else doc_id

    min_rank: dict[tuple, float] = {}
    for doc_id, text in documents:
        for window in ngrams(words(text), size):
            min_rank[window] = min(min_rank.get(window, math.inf), rank(doc_id))
    results = []
    for doc_id, text in documents:
        indexed_ngrams = enumerate(ngrams(words(text), size))
        starts = [
            start for start, ngram in indexed_ngrams if min_rank[ngram] < rank(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        results.append(
            (doc_id, [word for i, word in enumerate(words(text)) if i not in removed])
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    lowercase_words = words(ascii_lower(text))
    return (
        set(ngrams(lowercase_words, min(size, len(lowercase_words))))
        if lowercase_words
        else set()
    )


def components(
    texts: list[str | None], size: int, threshold_pct: int = 80
) -> list[int]:
    shingle_sets, labels = [shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def overlap(
    text: str | None, items: list[Document], get_window_size
) -> tuple[set[int], list[str]]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    hit_positions, item_ids = set(), set()
    for item_id, item_text in items:
        if size := len(tokenize(item_text)) and get_window_size(
            len(tokenize(item_text))
        ):
            item_ngrams = set(ngrams(tokenize(item_text), size))
            for start, window in enumerate(ngrams(tokenize(text), size)):
                if window in item_ngrams:
                    hit_positions.update(range(start, start + size))
                    item_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in item_ids - {None})


def quality_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := ngrams(tokens, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def strict_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> str:
        return re.sub("[^0-9]", "", candidate)

    def is_card(candidate: str) -> bool:
        weighted_digits = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        luhn_sum = sum(value - 9 * (value > 9) for value in weighted_digits)
        return 13 <= len(extract_digits(candidate)) <= 19 and luhn_sum % 10 == 0

    def is_ip(candidate: str) -> bool:
        return max(map(int, candidate.split("."))) <= 255

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def plain_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])

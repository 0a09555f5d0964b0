"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is an English contraction, a run of letters, numbers or other symbols with its leading
space, or a run of whitespace. Word boundaries are computed for a whole batch of texts at once from
the classes of adjacent characters.
"""

import sys
from functools import cache

import numpy as np

from martwright.llm.arrays import concat_ranges

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    from tokenizers import Regex, normalizers

    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, drop_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = normalizers.Replace(Regex(drop_pattern), "")
        # Process one Unicode plane at a time: the library uses far more memory than its input.
        for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 1 << 16):
            characters = plane.tobytes().decode("utf-32-le", errors="ignore")
            classes[_code_points(class_filter.normalize_str(characters))] = char_class
    return classes


def word_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    atomic_spans: np.ndarray,
    class_lookup: np.ndarray,
) -> np.ndarray:
    """Return the byte offsets of all word boundaries in a batch of UTF-8 texts.

    ``atomic_spans`` holds the start and end of spans treated as one word regardless of content.
    """
    code_points = _code_points(data.tobytes().decode() + "\0\0")
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    atomic_spans = np.searchsorted(byte_offsets, atomic_spans)
    is_forced = np.zeros(len(code_points), bool)
    is_forced[np.searchsorted(byte_offsets, text_offsets)] = is_forced[
        atomic_spans.ravel()
    ] = True

    classes = class_lookup[code_points]
    is_start = is_forced.copy()
    is_start[1:] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_start[1:] & ~is_forced[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_forced[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[
        concat_ranges(
            atomic_spans[:, 0] + 1, atomic_spans[:, 1] - atomic_spans[:, 0] - 1
        )
    ] = False
    return byte_offsets[is_start[: len(byte_offsets)]]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

"""Byte-level BPE encoding and decoding.

The vocabulary is size-checked and broadcast, so documents are encoded without a shuffle. Each
distinct word is encoded only once per chunk of texts.
"""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from martwright.llm.columns import to_valid_utf8
from martwright.llm.merges import MergeTable
from martwright.llm.pretokens import character_classes, word_offsets
from martwright.llm.tasks import with_python_columns
from martwright.storage.paths import SharedPath

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

# Vocabulary files map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NONPRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


class Tokenizer:
    """A byte-level BPE tokenizer that produces the same IDs as the ``tokenizers`` library.

    Attributes:
        special_ids: Mapping from each added token, such as ``<|endoftext|>``, to its ID.
    """

    def __init__(self, description: dict) -> None:
        _check_supported(description)
        model = description["model"]
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            vocab, [tuple(map(_token_to_bytes, pair)) for pair in pairs]
        )
        self._classes = character_classes()
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

        id_to_bytes = {token_id: token_bytes for token_bytes, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in self.special_ids.items()
        }
        # Unknown IDs decode to the extra empty entry at the end.
        decode_table = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(decode_table, pa.large_binary())

    @staticmethod
    def load(spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file, by default from the ``$TOKENIZER_DIR`` directory."""
        if path is None:
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
        file = SharedPath(spark, path)
        if file.size() > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be broadcast")
        return _parse_tokenizer(file.read_text())

    def encode(self, texts: pa.Array, match_special: bool = True) -> pa.ListArray:
        """Encode texts as token IDs. If ``match_special`` is false, added tokens are plain text."""
        data, text_offsets = flatten_to_bytes(texts)
        matches = self._find_special(data, text_offsets) if match_special else []
        special_spans = np.array([match.span() for match in matches], np.int64).reshape(
            -1, 2
        )
        boundaries = word_offsets(data, text_offsets, special_spans, self._classes)

        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        tokens, offsets = self._merges.encode(*flatten_to_bytes(words.dictionary))
        word_idx = words.indices.to_numpy()
        starts = offsets[word_idx]
        counts = np.diff(offsets)[word_idx]
        special_idx = np.searchsorted(boundaries, special_spans[:, 0])
        counts[special_idx] = 1

        ids = tokens[concat_ranges(starts, counts)]
        id_offsets = lengths_to_offsets(counts).astype(np.int32)
        ids[id_offsets[special_idx]] = [
            self.special_ids[match[0].decode()] for match in matches
        ]
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, text_offsets)], ids
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token IDs to a string."""
        unk_id = len(self._spellings) - 1
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        )
        data, offsets = flatten_to_bytes(token_bytes)
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        texts = to_binary_array(data, offsets[lengths_to_offsets(counts)]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _find_special(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[re.Match]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        content = data.tobytes()
        spans = zip(text_offsets, text_offsets[1:])
        return [
            match
            for start, end in spans
            for match in pattern.finditer(content, start, end)
        ]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, match_special: bool = True
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation, padding or extra tokens.

    Rows are encoded independently, so document IDs and duplicate rows have no effect. Null or empty
    text yields no tokens. Disable ``match_special`` to stop text from injecting separator tokens.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        return [tokenizer_bc.value.encode(texts, match_special)]

    return with_python_columns(
        docs, to_valid_utf8("text"), encode_batch, "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_python_columns(
        df,
        F.col("token_ids"),
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded_text string",
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task, not two."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)]

    schema = "token_ids array<int>, decoded_text string"
    return with_python_columns(docs, to_valid_utf8("text"), round_trip_batch, schema)


@lru_cache(maxsize=2)
def _parse_tokenizer(description: str) -> Tokenizer:
    return Tokenizer(json.loads(description))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NONPRINTABLE_BYTE_MAP).encode("latin-1")


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")

"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import sys
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.arrays import flatten_to_bytes
from martwright.llm.bpe import Tokenizer, decode, encode
from martwright.llm.merges import MergeTable
from tests.llm.corpus import column, make_documents_df, generate_prose

TEXT_FRAGMENTS = [
    *"''stSa1!é中😀\0\x1c\x85\u00a0\u2028   \n\t",
    "re",
    "ll",
    "the",
    "<|",
    "<|endoftext|>",
]


def edge_case_texts() -> list[str]:
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    return [
        *texts,
        "a" * 5001,
        " " * 999,
        "".join(rng.choices("ethan", k=9000)),
        generate_prose(1),
    ]


def reference_token_ids(library, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_token_ids_match_reference_and_round_trip(spark, tokenizer, library):
    texts = edge_case_texts()
    result_df = decode(
        encode(make_documents_df(spark, [*texts, None]), tokenizer), tokenizer
    )
    actual = result_df.toArrow().sort_by("doc_id")
    assert actual["token_ids"].to_pylist() == reference_token_ids(library, [*texts, ""])
    assert actual["decoded_text"].to_pylist() == [*texts, ""]


def test_encoding_matches_reference_across_unicode_range(tokenizer, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 23),
    ]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decoding_arbitrary_ids_matches_reference(tokenizer, library):
    rng = Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=8) for _ in range(2000)
    ]
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert tokenizer.decode(pa.array([*id_sequences, None, [None, -1]])) == [
        *expected,
        "",
        "",
    ]


def test_special_token_can_be_encoded_as_plain_text(spark, tokenizer):
    encoded_df = encode(
        make_documents_df(spark, ["<|endoftext|>"]), tokenizer, match_special=False
    )
    (ids,) = column(encoded_df, "token_ids")
    assert len(ids) > 1 and tokenizer.decode(pa.array([ids])) == ["<|endoftext|>"]


@pytest.mark.parametrize("seed", range(10))
def test_pair_compatibility_and_encoding_match_naive_bpe(seed):
    rng = Random(seed)
    merges = []
    vocabulary = [b"a", b"b"]
    while len(merges) < 14:
        left, right = rng.choices(vocabulary, k=2)
        if left + right not in vocabulary and len(left + right) < 6:
            merges.append((left, right))
            vocabulary.append(left + right)
    token_to_id = {
        token: i
        for i, token in enumerate([*(bytes([b]) for b in range(256)), *vocabulary[2:]])
    }

    def naive_encode(word: bytes) -> list[int]:
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
        ]:
            _, position = min(candidates)
            parts[position : position + 2] = [b"".join(parts[position : position + 2])]
        return [token_to_id[part] for part in parts]

    table = MergeTable(token_to_id, merges)
    pairs = list(
        product(
            [
                token
                for token in vocabulary
                if naive_encode(token) == [token_to_id[token]]
            ],
            repeat=2,
        )
    )
    id_pairs = [[token_to_id[left], token_to_id[right]] for left, right in pairs]
    expected = [
        naive_encode(b"".join(pair)) == id_pair
        for pair, id_pair in zip(pairs, id_pairs)
    ]
    assert table.compatible(*np.array(id_pairs).T).tolist() == expected

    words = [bytes(rng.choices(b"ab", k=size)) for size in (*range(1, 40), 300)]
    tokens, offsets = table.encode(*flatten_to_bytes(pa.array(words)))
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(naive_encode, words)
    )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Tokenizer.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

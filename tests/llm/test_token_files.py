"""Tests for writing and counting tokens in flat files. The "cut" file is deliberately truncated."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.shop import rows

ENCODED_SCHEMA = "doc_id long, token_ids array<int>"


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, ">u4"), (10_000, "<u2")]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, block_tokens, dtype
):
    rng = Random(1)
    token_dir = tmp_path / "token files"
    # Two consecutive 256 tokens contain the bytes of the separator (1), but not on a token boundary.
    files = {
        "mixed": rng.choices([1, 256, 256, 9], k=200) + [1],
        "long": [256] * 100 + [1, 1] + [9] * 30,
        "open": [9] * 14,
        "empty": [],
    }
    token_dir.mkdir()
    expected = [("cut", 0, 0, 0, True), ("cut", 1, 1, 0, False)]
    (token_dir / "cut").write_bytes(np.array([1], dtype).tobytes() + b"\1")
    (token_dir / "_draft").write_bytes(b"skipped!")
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(token_dir / name)
        ends = [i for i, token in enumerate(tokens) if token == 1]
        ends += [len(tokens)] * (tokens[-1:] not in ([], [1]))
        for position, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, position, prev_end + 1, end - prev_end - 1, end < len(tokens))
            )

    counts_df = count_tokens(spark, str(token_dir), TokenFormat(1, dtype), block_tokens)
    assert rows(
        counts_df.withColumn("file", F.substring_index("file", "/", -1))
    ) == sorted(expected)


def test_counts_match_written_documents_by_file_and_position(spark, tmp_path):
    documents = [(i, [7] * (i * 13 % 50)) for i in range(40)] + [
        (5, [7]),
        (5, [7]),
        (None, None),
    ]
    token_dir = str(tmp_path / "token files")
    token_format = TokenFormat(separator=0)
    encoded_df = spark.createDataFrame(documents, ENCODED_SCHEMA)
    index_df = write_token_files(encoded_df, token_dir, token_format)
    counts_df = count_tokens(spark, token_dir, token_format, 16).join(
        index_df, ["file", "position"], "full"
    )
    expected_df = encoded_df.selectExpr("doc_id", "coalesce(array_size(token_ids), 0)")
    assert rows(counts_df, "doc_id", "n_tokens") == rows(expected_df)
    with pytest.raises(FileExistsError):
        write_token_files(encoded_df, token_dir, token_format)


def test_rejects_document_containing_separator(spark, tmp_path):
    encoded_df = spark.createDataFrame([(1, [3, 0, 3])], ENCODED_SCHEMA)
    with pytest.raises(PySparkException, match="cannot hold"):
        write_token_files(encoded_df, str(tmp_path), TokenFormat(separator=0))


def test_empty_input_produces_no_counts(spark, tmp_path):
    token_format = TokenFormat(separator=0)
    assert write_token_files(
        spark.createDataFrame([], ENCODED_SCHEMA), str(tmp_path), token_format
    ).isEmpty()
    assert count_tokens(spark, str(tmp_path), token_format).isEmpty()

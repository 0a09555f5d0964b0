"""Contract tests for all operators: edge-case rows, extra columns and query plans."""

import re

import pytest
from pyspark.sql import functions as F

from martwright.llm.bpe import Tokenizer, encode_and_decode
from martwright.llm.credentials import find_secrets
from martwright.llm.decontamination import find_contamination
from martwright.llm.licenses import scan_licenses
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.pii import find_pii
from martwright.llm.quality import assess_quality
from martwright.llm.substrings import remove_repeated_passages
from martwright.llm.urls import filter_urls
from tests.llm.corpus import frame, generate_prose
from tests.shop import sort_nulls_last
from tests.test_plans import explain_plan

OPERATORS = {
    "substrings": remove_repeated_passages,
    "licenses": scan_licenses,
    "near_duplicates": group_near_duplicates,
    "urls": lambda df: filter_urls(df.withColumn("url", F.col("text"))),
    "contamination": lambda df: find_contamination(
        df, frame(df.sparkSession, [(1, generate_prose(1)), (None, None)], "item_id")
    ),
    "pii": find_pii,
    "quality": assess_quality,
    "secrets": find_secrets,
    "bpe": lambda df: encode_and_decode(df, Tokenizer.load(df.sparkSession)),
}

# Expected output of each operator for null or empty text.
EXPECTED_FOR_EMPTY_TEXT = {
    "substrings": {"n_words": 0, "n_removed": 0},
    "licenses": {"licenses": [], "license_category": "none"},
    "near_duplicates": {"n_shingles": 0, "kept": True},
    "urls": {"host": "", "rule": None, "verdict": "allow"},
    "contamination": {"n_words": 0, "n_hit": 0, "item_ids": []},
    "pii": {"pii": []},
    "quality": {"n_words": 0, "clean_text": "", "kept": False},
    "secrets": {"secrets": []},
    "bpe": {"token_ids": [], "decoded_text": ""},
}

CONFLICTING_COLUMNS = (
    "n_words",
    "kept",
    "pii",
    "token_ids",
    "licenses",
    "host",
    "doc",
    "node",
    "block",
)
PASSTHROUGH_COLUMNS = ("_step0", "_STEP1_masked", "count", "start")

# Long repeated sequences that cause quadratic backtracking or a stack overflow in a naive regex.
LONG_RUNS = "\n".join(
    fragment * 20_000 for fragment in ("a", "1", "1 ", " ", ".", "a.", "\n", "-", "Ab")
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, generate_prose(1)),
    (3, generate_prose(2)),
    (3, generate_prose(2)),
    (3, "\0"),
]
EDGE_CASE_ROWS += [
    (4, generate_prose(3, sentences=5000)),
    (5, f"licence token={LONG_RUNS} @"),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS + PASSTHROUGH_COLUMNS, F.lit("theirs")
    ) | {"lang": F.lit(None).cast("int")}
    docs_df = frame(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    result_df = OPERATORS[name](docs_df)
    actual = result_df.toArrow().to_pylist()

    assert len(set(result_df.columns)) == len(result_df.columns)
    assert sort_nulls_last((row["doc_id"],) for row in actual) == sort_nulls_last(
        row[:1] for row in EDGE_CASE_ROWS
    )
    for row in actual:
        assert all(
            row.get(column, "theirs") == "theirs" for column in PASSTHROUGH_COLUMNS
        )
        assert (
            row["doc_id"] not in (1, 2)
            or EXPECTED_FOR_EMPTY_TEXT[name].items() <= row.items()
        )

    empty_df = OPERATORS[name](frame(spark, []).withColumns(extra_columns))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("name", ["licenses", "quality", "secrets"])
def test_native_expression_operators_use_no_python_udfs(spark, name):
    result_df = OPERATORS[name](frame(spark, EDGE_CASE_ROWS[:3]))
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))


@pytest.mark.parametrize(
    "name", ["licenses", "quality", "urls", "contamination", "pii", "bpe"]
)
def test_filtered_row_level_operators_do_not_shuffle_or_reevaluate_udfs(spark, name):
    result_df = OPERATORS[name](frame(spark, EDGE_CASE_ROWS[:3]))
    plan = explain_plan(result_df.where(F.hash(*result_df.columns) > 0))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1

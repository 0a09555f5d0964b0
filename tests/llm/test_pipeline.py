"""End-to-end pipeline tests. The documents and the email address in one of them are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import frame, generate_prose, write_corpus
from tests.shop import rows

BENCHMARK_ITEM = generate_prose(0, sentences=2)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, library):
    documents = {
        1: generate_prose(1),
        2: f"Home | Shop | Cart\n{generate_prose(1)} Really.",
        3: " | ".join(generate_prose(3).split()),
        4: f"{generate_prose(4)}\n{BENCHMARK_ITEM}\n{generate_prose(5)}",
        5: f"{generate_prose(6)} Ask ann@example.com today.\nBack to top",
        6: None,
    }
    corpus_dir = write_corpus(
        tmp_path, [*documents.items(), (1, generate_prose(1))], [(1, BENCHMARK_ITEM)]
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted((row.doc_id, library.decode(row.token_ids)) for row in result) == [
        (1, generate_prose(1)),
        (4, f"{generate_prose(4)}\n….\n{generate_prose(5)}"),
        (5, f"{generate_prose(6)} Ask [EMAIL] today."),
    ]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("pii", [1, 2, 3, 3, 4, None]),
        ("bpe", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, kept_ids
):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(3)),
        (3, generate_prose(3)),
        (4, generate_prose(4, 3000)),
        (None, generate_prose(5)),
    ]
    null_columns = dict.fromkeys(
        ("lang", "source", "kept", "token_ids"), F.lit(None).cast("string")
    )
    docs_df = frame(spark, edge_case_rows).withColumns(
        null_columns | {"n_chars": F.lit(None).cast("long")}
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, write_corpus(tmp_path, [], [(1, BENCHMARK_ITEM)]))
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == kept_ids
    if name != "bpe":
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()

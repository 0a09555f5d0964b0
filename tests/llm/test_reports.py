"""Tests for the audit reports, run against the sample corpus."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries, sql
from tests.expected import assert_same_table
from tests.llm import brute_force
from tests.llm.corpus import write_corpus
from tests.llm.test_quality import MEASURES
from tests.shop import rows


@pytest.fixture(scope="module")
def texts(samples) -> list[str | None]:
    sample = pq.read_table(samples / "sf0.001/documents.parquet").sort_by("doc_id")
    return [
        *sample["text"].to_pylist(),
        None,
        "",
        " One\vtwo,\n\nthree  <|endoftext|> ",
    ]


@pytest.fixture(scope="module")
def corpus(samples, texts, tmp_path_factory) -> str:
    items = pq.read_table(samples / "sf0.001/benchmark.parquet")["text"].to_pylist()
    items += [None, "", "two three"]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), enumerate(texts), enumerate(items)
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["passages", "near_duplicates", "benchmark"],
)
def test_report_matches_reference_sql(spark, corpus, report, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus}/{table}.parquet'"
            )
        assert_same_table(
            report(spark, corpus).toArrow(), pa.table(connection.sql(statement))
        )


@pytest.mark.parametrize(
    ("report", "spans_of"),
    [
        (queries.personal_data, brute_force.strict_personal_data),
        (queries.secret_findings, brute_force.plain_secrets),
    ],
    ids=["personal_data", "secrets"],
)
def test_spans_are_counted_hashed_and_listed(spark, corpus, texts, report, spans_of):
    for row, text in zip(sorted(report(spark, corpus).collect()), texts, strict=True):
        spans = [":".join(map(str, span)) for span in spans_of(text)]
        assert row.base_sha256 == brute_force.digest(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        for name, count in list(row.asDict().items())[1:-2]:
            assert count == sum(
                span.startswith(name.removeprefix("n_")) for span in spans
            )


def test_token_digests_match_reference(spark, corpus, texts, library):
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append((doc_id, len(ids), *map(brute_force.digest, digest_inputs)))
    assert rows(queries.report_token_round_trip(spark, corpus)) == expected


def test_quality_verdicts_match_labels(spark, samples, corpus, texts):
    report_pdf = (
        queries.report_quality_verdicts(spark, corpus).toPandas().sort_values("doc_id")
    )
    metrics = report_pdf[list(MEASURES)].itertuples(index=False, name=None)
    assert list(metrics) == [brute_force.quality_measures(text) for text in texts]
    labels_pdf = pq.read_table(samples / "sf0.001/labels.parquet").to_pandas()
    joined_pdf = report_pdf[~report_pdf.base_failed].merge(labels_pdf)
    assert len(joined_pdf) > 50 and (joined_pdf.kept == (joined_pdf.quality == 1)).all()


def test_reports_license_iff_document_has_notice(spark, corpus, texts):
    actual = rows(queries.report_licenses(spark, corpus), "doc_id", "licenses")
    has_notice = [
        any(marker in (text or "") for marker in ("icense", "All rights"))
        for text in texts
    ]
    assert [bool(licenses) for _, licenses in actual] == has_notice and any(has_notice)


def test_every_page_is_classified_by_rule_or_soft_terms(spark, samples):
    report_pdf = queries.report_url_verdicts(spark, str(samples / "sf0.01")).toPandas()
    assert (
        len(report_pdf) == pq.read_metadata(samples / "sf0.01/pages.parquet").num_rows
    )
    unmatched_pdf = report_pdf[report_pdf.rule.isna()]
    assert (
        (unmatched_pdf.verdict == "block") == unmatched_pdf.soft_terms.str.contains(",")
    ).all()

"""Audit reports: each applies one operator to a corpus and returns a summary row per document.

Texts and lists are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.bpe import Tokenizer, encode_and_decode
from martwright.llm.columns import null_to_empty
from martwright.llm.comparisons import SimilarityConfig
from martwright.llm.credentials import find_secrets
from martwright.llm.decontamination import find_contamination
from martwright.llm.licenses import scan_licenses
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.pii import STRICT_KINDS, find_pii
from martwright.llm.quality import assess_quality
from martwright.llm.substrings import remove_repeated_passages
from martwright.llm.tables import read_table, read_texts
from martwright.llm.urls import SiteRule, filter_urls

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"\s\s+|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_texts(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def report_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the supporting sentences."""
    return scan_licenses(read_texts(spark, corpus_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_texts(spark, corpus_dir), SimilarityConfig(shingle_words=2)
    )


def report_url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether the URL filter allows or blocks each page."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES).select(
        *("page_id", "host", "path", "rule", "verdict"),
        F.array_join("strict_terms", ",").alias("strict_terms"),
        F.array_join("soft_terms", ",").alias("soft_terms"),
        "soft_weight",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the contaminated words and matched benchmark items in each document."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(read_texts(spark, corpus_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the PII spans in each document, using a model fitted to the corpus."""
    findings = find_pii(read_texts(spark, corpus_dir))
    return findings.select("doc_id", *_summarize_spans(F.col("pii"), STRICT_KINDS))


def report_quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    return assess_quality(read_texts(spark, corpus_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_as", "lost_chars"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    findings = find_secrets(read_texts(spark, corpus_dir))
    return findings.select(
        "doc_id", *_summarize_spans(F.col("secrets"), ("assign", "access", "hex"))
    )


def report_token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash the token ids and the decoded text."""
    tokenizer = Tokenizer.load(spark, tokenizer_file)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(read_texts(spark, corpus_dir), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def _summarize_spans(spans: Column, base_kinds: tuple[str, ...]) -> list[Column]:
    """Count and hash the fixed-pattern spans (``base_kinds``), and serialize all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]

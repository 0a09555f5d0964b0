"""From raw documents to training tokens: clean, deduplicate, decontaminate, mask and encode.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All but
the last return the ``documents`` schema, with ``n_chars`` recomputed from the current text. Extra
columns are dropped, nulls in ``doc_id``, ``lang`` and ``source`` are preserved, texts are
processed in full, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.bpe import Tokenizer, encode_and_decode
from martwright.llm.columns import null_to_empty
from martwright.llm.decontamination import decontaminate
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.pii import mask_pii
from martwright.llm.quality import filter_by_quality
from martwright.llm.tables import DOCUMENT_COLUMNS, read_table
from martwright.session import create_session
from martwright.storage.scratch import materialize


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts."""
    return _to_document_schema(filter_by_quality(docs.select(*DOCUMENT_COLUMNS)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster and deduplicate identical rows.

    Texts without words are never treated as near duplicates and are kept.
    """
    return _to_document_schema(drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS)))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop mostly contaminated documents.

    All other rows are unchanged, including duplicates and rows without text.
    """
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return _to_document_schema(decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _to_document_schema(mask_pii(docs.select(*DOCUMENT_COLUMNS)))


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and flag whether the text round-trips."""
    return encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), Tokenizer.load(spark)
    ).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory."""
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    return docs


def _to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(create_session(), arguments.corpus_dir).write.parquet(arguments.output_dir)

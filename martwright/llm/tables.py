"""Readers for corpus tables, each stored as a Parquet file or directory ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.parquet import source_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(str(source_path(spark, corpus_dir, table)))


def read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the ``documents`` table."""
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")

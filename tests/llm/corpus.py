"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SYLLABLES = "ba co di fé gu ha jo ki lu mo nü pa qui ro su ta vo wy zi".split()


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def generate_prose(seed: int, sentences: int = 10) -> str:
    """Generate clean text with ten words per sentence. Different seeds share no passages."""
    rng = Random(seed)
    return " ".join(
        " ".join(random_words(rng, 10)).capitalize() + "." for _ in range(sentences)
    )


def frame(
    spark: SparkSession, documents: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(_table(documents, id_column))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def write_corpus(
    output_dir: Path, documents: Iterable[Document], benchmark_items: Iterable[Document]
) -> str:
    table = _table(documents, "doc_id")
    for name, value in (("lang", "en"), ("source", "web"), ("n_chars", 0)):
        table = table.append_column(name, pa.repeat(value, len(table)))
    pq.write_table(table, output_dir / "documents.parquet")
    pq.write_table(_table(benchmark_items, "item_id"), output_dir / "benchmark.parquet")
    return str(output_dir)


def _table(records: Iterable[Document], id_column: str) -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )

"""From raw documents to token ids: the stages that prepare a text corpus for training.

Each stage takes the documents that the one before it kept, as stored, and writes its
own result, so a run can be inspected or taken up again after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import bpe, decontamination, language_id, line_index, near_duplicates
from shoplytics.session import written
from shoplytics.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without any letters."""
    return language_id.drop_unidentified(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that three or more documents share in one of them only; ``n_chars`` follows the text."""
    return (line_index.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold text of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", identified),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", decontaminated),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

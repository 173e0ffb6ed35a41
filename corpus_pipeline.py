"""Turns raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is a Parquet table as it was
read, and returns the documents it keeps. Results are stored as Parquet for the next stage,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.llm import decontamination, quality_rules, secret_scans, shingle_join, source_mixing
from saldo.session import materialize
from saldo.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the plain limits or are outliers of their source."""
    return quality_rules.keep_good(docs, stored=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 80% or more."""
    return shingle_join.keep_one(docs, words=5, percent=80, stored=True)


def benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), stored=True)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blacks out secrets in the texts."""
    return secret_scans.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Chooses documents by the target weights of their sources; adds ``words_taken``."""
    return source_mixing.take_documents(docs, stored=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmarks),
    ("secrets", secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table of the folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs

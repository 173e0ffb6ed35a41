"""Readers for the landed input tables.

Every input is a Parquet table named after its content below one folder. Reading
goes through ``spark.read.parquet`` so that column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
OPERATORS_ACTIVE = "operators_active"
OPERATORS_CANCELLED = "operators_cancelled"
LEDGER_ARCHIVES = "ledger_archives"
REGISTRY_FILES = "registry_files"
LISTING_PAGES = "listing_pages"
LANDED_FILES = "landed_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))

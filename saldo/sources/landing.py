"""The landing tables of scanned files, shared by batch and streaming ingestion.

They hold data rows, ``reject`` and ``done`` rows, partitioned by ``kind``. A ``done`` row
per file records progress: a rerun opens only files without one. A call's rows are one batch
of the store, which appears whole or not at all, so a retried call never lands a file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saldo.session import materialize
from saldo.sources.archives import SCAN_SCHEMA, lines_of, rejects_of, scan_archives
from saldo.stores import add_batch, finished_batches, read_batches


def land(files: DataFrame, scan: Callable[[DataFrame], DataFrame], schema: StructType, landing_dir: str) -> DataFrame:
    """Scans the files (by ``path``) not landed before and returns all landed rows."""
    spark = files.sparkSession
    if finished_batches(spark, landing_dir):
        done = read_batches(spark, landing_dir, schema).where("kind = 'done'").select("path")
        # Paths are compared alone, so that the contents of old files are not shuffled.
        new = materialize(files.select("path").distinct().join(done, "path", "left_anti"))
        files = files.join(new, "path", "left_semi")
    add_batch(scan(files), landing_dir, "kind")
    return read_batches(spark, landing_dir, schema)


def land_archives(archives: DataFrame, landing_dir: str) -> DataFrame:
    """Lands the ledger archives not landed before; returns all landed lines."""
    return lines_of(land(archives, scan_archives, SCAN_SCHEMA, landing_dir))


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lines_of(read_batches(spark, landing_dir, SCAN_SCHEMA))


def landed_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rejects_of(read_batches(spark, landing_dir, SCAN_SCHEMA))

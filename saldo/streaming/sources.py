"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_pattern(path: str) -> str:
    """A glob that matches exactly ``path``, whether it is a folder of part files or a
    single Parquet file (the file source wants a pattern or a folder, not a file)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a Parquet table as a stream of arriving files, with the table's schema.

    Files count however old their modification time is, as copies may keep old times.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_pattern(path))

"""Stored tables that grow batch by batch and survive a crash at any point.

Each batch is written to a folder of its own and then named in a list. Readers take only
listed batches, so files that a crashed job left behind are never seen.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def finished_batches(spark: SparkSession, store: str) -> list[str]:
    """Names of the finished batches in the order they were added."""
    try:
        listed = spark.read.schema("position long, batch string").parquet(f"{store}/finished")
    except AnalysisException:  # nothing is stored yet
        return []
    return [row["batch"] for row in listed.orderBy("position").collect()]


def add_batch(rows: DataFrame, store: str, *partitions: str) -> None:
    """Appends ``rows`` as one batch. One writer at a time may add to a store."""
    spark, batch = rows.sparkSession, uuid.uuid4().hex
    position = len(finished_batches(spark, store))
    rows.write.partitionBy(*partitions).parquet(f"{store}/rows/batch={batch}")
    entry = spark.range(1, numPartitions=1).select(F.lit(position).cast("long").alias("position"), F.lit(batch).alias("batch"))
    entry.write.mode("append").parquet(f"{store}/finished")


def read_batches(spark: SparkSession, store: str, schema: StructType, latest: bool = False) -> DataFrame:
    """The rows of all finished batches, or of the ``latest`` one; none before the first."""
    batches = finished_batches(spark, store)[-1 if latest else 0 :]
    if not batches:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{store}/rows")
    return reader.parquet(*(f"{store}/rows/batch={batch}" for batch in batches)).select(*schema.names)

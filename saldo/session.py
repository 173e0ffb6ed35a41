"""Where jobs keep the tables they write.

Jobs that land files (exports, star schema, incremental tables, streaming sinks and
their checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so concurrent runs never
share files and nothing outside a run's own folder is ever touched.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a
    private temporary folder is created and registered as the checkpoint folder.
    On a cluster the setting is required, because a machine-local folder would not
    be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="saldo-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/saldo/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and continues from the stored result.

    Used where a job reads the same intermediate table in several branches (a table
    and statistics derived from it, or two periods of it): without it each branch would
    rescan and re-aggregate the raw inputs. The result is written once as a Parquet
    table in a fresh folder below the shared folder and read back, so it survives the
    loss of the executors that computed it, cuts the lineage a recovery would replay,
    and gives the optimizer exact sizes. (``DataFrame.checkpoint()`` would compute its
    input twice unless it were also cached.)
    """
    spark = df.sparkSession
    path = run_dir(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that run inside hand Python functions batches of about ``size`` bytes.

    Spark counts a batch by its rows, so long texts make it large, and every task holds
    several copies of it. A limit in bytes that the session already has stays in force.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.unset(key)


def number_rows(df: DataFrame, stored: bool = False) -> DataFrame:
    """``(row, doc)``: every row of ``df`` as a struct, with a unique number.

    All branches of a job see the same numbers. Joins on them keep rows apart whose own ids
    are null or repeated. ``stored`` says that ``df`` is a Parquet table as it was read: its
    rows are numbered by file and place there, without a copy. Else they are stored anew.
    """
    doc = F.struct(*df.columns).alias("doc")
    if not stored:
        return materialize(df.select(F.monotonically_increasing_id().alias("row"), doc))
    placed = df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"), doc)
    names = sorted(r["file"] for r in placed.select("file").distinct().collect())
    files = df.sparkSession.createDataFrame(list(enumerate(names)), "number long, file string")
    # The driver holds the list of a table's files in any case, so it is small enough to send.
    return placed.join(F.broadcast(files), "file").select((F.shiftleft("number", 36) + F.col("at")).alias("row"), "doc")

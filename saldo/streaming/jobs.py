"""Streaming ingestion of archives, running quarter totals and the upserted
consolidated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.amounts import AMOUNT_TYPE
from saldo.operators.expenses import (
    CONSOLIDATED_COLUMNS, CONSOLIDATED_SCHEMA, add_quality_flags, enrich, expense_lines, sum_by_operator_quarter,
)
from saldo.plans.incremental import read_partitioned, write_partitions
from saldo.plans.ledger import load_master
from saldo.plans.sql import with_consolidated
from saldo.session import run_dir
from saldo.sources.landing import land_archives, landed_lines
from saldo.stores import add_batch, finished_batches, read_batches
from saldo.streaming.sources import stream_table


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_ledger_archives(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingests archives as their files arrive; every archive lands exactly once.

    The file source's checkpoint skips files already read; inside each micro-batch the
    landing table's progress rows skip archive paths already landed, so a batch that
    is replayed after a failure lands nothing twice. Rejects are recorded beside the
    lines, also once.
    """
    out = output_dir or run_dir(spark, "archive_stream")
    source = stream_table(
        spark, source_path or tables.table_path(tables_dir, tables.LEDGER_ARCHIVES), max_files_per_trigger
    )

    def land(batch: DataFrame, epoch_id: int) -> None:
        land_archives(batch, f"{out}/landing")

    _run(source.writeStream.foreachBatch(land), f"{out}/_checkpoint")
    return landed_lines(spark, f"{out}/landing")


def streaming_quarter_totals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running expense totals per quarter as ledger lines land, however late.

    No watermark: a line landing years after its quarter still counts. The state is
    one row per quarter and survives restarts in the checkpoint. Every micro-batch
    publishes the complete totals into its own folder (``totals/epoch=N``), so a
    replayed batch rewrites only its own copy and readers take the newest one.
    """
    out = output_dir or run_dir(spark, "quarter_totals")
    lines = stream_table(spark, source_path or tables.table_path(tables_dir, tables.LEDGER_LINES), max_files_per_trigger)
    totals = (
        expense_lines(lines)
        .groupBy("year", "quarter")
        .agg(F.sum("amount").try_cast(AMOUNT_TYPE).alias("total"), F.count_if(F.col("amount") != 0).alias("lines"))
        .where(F.col("lines") > 0)
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/epoch={epoch_id}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")
    return latest_totals(spark, f"{out}/totals")


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals published by the newest micro-batch."""
    published = spark.read.parquet(folder)
    newest = published.select(F.max("epoch")).scalar()
    return published.where(F.col("epoch") == newest).select("year", "quarter", "total", "lines")


def stream_expense_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the consolidated table current as ledger lines land.

    A streaming aggregate holds the running sum of every (operator, year, quarter);
    each micro-batch emits the keys it changed with their sums over all lines so far.
    Those rows are enriched and flagged, and the quarters they touch are rewritten:
    their current rows minus the changed keys, plus the changed rows. The new content
    of those quarters is first committed to a staging folder of the batch; a replayed
    batch re-applies a committed staging folder instead of recomputing it from a table
    that a crash may have left half rewritten. Rewriting a quarter with the same rows
    is idempotent, so replays never double count.
    """
    out = output_dir or run_dir(spark, "expense_upsert")
    table = f"{out}/consolidated"
    master = load_master(spark, tables_dir)
    lines = stream_table(spark, source_path or tables.table_path(tables_dir, tables.LEDGER_LINES), max_files_per_trigger)
    sums = sum_by_operator_quarter(expense_lines(lines))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        staging = f"{out}/staging/epoch={epoch_id}"
        if finished_batches(spark, staging):
            # The batch must still run so the aggregate commits its state.
            batch.write.format("noop").mode("overwrite").save()
        else:
            stage(batch, staging)
        write_partitions(read_batches(spark, staging, CONSOLIDATED_SCHEMA), table)

    def stage(batch: DataFrame, staging: str) -> None:
        changed = add_quality_flags(enrich(batch, master)).select(*CONSOLIDATED_COLUMNS).persist()
        touched = changed.select("year", "quarter").distinct()
        kept = read_partitioned(spark, table).join(touched, ["year", "quarter"], "left_semi")
        keys = changed.select(
            F.col("entity_id").alias("c_entity_id"), F.col("year").alias("c_year"), F.col("quarter").alias("c_quarter")
        )
        same_key = (
            kept["entity_id"].eqNullSafe(keys["c_entity_id"])
            & (kept["year"] == keys["c_year"])
            & (kept["quarter"] == keys["c_quarter"])
        )
        add_batch(kept.join(keys, same_key, "left_anti").select(*CONSOLIDATED_COLUMNS).unionByName(changed), staging)
        changed.unpersist()

    _run(sums.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoint")
    return read_partitioned(spark, table)


STREAMING_QUARTER_TOTALS_SQL = with_consolidated(
    "SELECT year, quarter, CAST(sum(amount) FILTER (WHERE amount <> 0) AS DECIMAL(18,2)) AS total, "
    "count(*) FILTER (WHERE amount <> 0) AS lines FROM expense_lines GROUP BY year, quarter "
    "HAVING count(*) FILTER (WHERE amount <> 0) > 0"
)
STREAM_EXPENSE_UPSERT_SQL = with_consolidated("SELECT * FROM flagged")

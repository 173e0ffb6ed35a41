"""Incremental maintenance: rerun consolidation for changed quarters only, and merge a
fresh registry snapshot into the stored operator dimension."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from saldo import tables
from saldo.functions.periods import archive_period
from saldo.operators.expenses import CONSOLIDATED_COLUMNS, CONSOLIDATED_SCHEMA, consolidate, expense_lines
from saldo.operators.joins import join_periods
from saldo.operators.registry import REGISTRY_COLUMNS, build_master
from saldo.plans.ledger import load_master
from saldo.plans.sql import MASTER_CTE, period_sql, with_consolidated
from saldo.session import materialize, run_dir
from saldo.stores import add_batch, read_batches

DEFAULT_CUTOFF = datetime.datetime(2020, 1, 1)


def write_partitions(df: DataFrame, path: str) -> None:
    """Overwrites only the (year, quarter) partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "quarter")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The table written by ``write_partitions``; no rows before the first write."""
    try:
        return spark.read.schema(CONSOLIDATED_SCHEMA).parquet(path).select(*CONSOLIDATED_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], CONSOLIDATED_SCHEMA)


def instant(lines: DataFrame, moment: datetime.datetime):
    """``moment`` as a literal of the same timestamp type as ``landed_at``, built from its
    text so that no time-zone conversion shifts it."""
    kind = "timestamp_ntz" if isinstance(lines.schema["landed_at"].dataType, TimestampNTZType) else "timestamp"
    return F.lit(moment.isoformat(sep=" ")).cast(kind)


def changed_periods(lines: DataFrame, since: datetime.datetime) -> DataFrame:
    """Quarters holding an expense line landed at or after ``since``."""
    fresh = lines.where(F.col("landed_at") >= instant(lines, since))
    return expense_lines(fresh).select("year", "quarter").distinct()


def reconsolidate_changed(lines: DataFrame, master: DataFrame, table: str, since) -> DataFrame:
    """Recomputes and rewrites the partitions touched by lines landed since ``since``.

    Only archives of the touched quarters are read again: their names, a few per quarter,
    become a filter of the scan. Untouched partitions keep their files.
    """
    # The changed quarters are stored once: they pick the lines to reread and, later,
    # mark the rewritten rows, and each use would otherwise rescan the ledger.
    touched = materialize(changed_periods(lines, since))
    year, quarter = archive_period(F.col("archive"))
    dated = lines.select("archive").distinct().select("archive", year.alias("year"), quarter.alias("quarter"))
    archives = [row["archive"] for row in join_periods(dated, touched, "left_semi").collect()]
    write_partitions(consolidate(expense_lines(lines.where(F.col("archive").isin(archives))), master), table)
    return touched


def merge_consolidated_periods(
    spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = DEFAULT_CUTOFF, table_dir: str | None = None
) -> DataFrame:
    """Run 1 consolidates lines landed before ``cutoff``; run 2 sees all lines and
    rewrites only the quarters that received new lines. Returns the final table with
    ``rewritten`` marking rows of rewritten partitions."""
    table = table_dir or run_dir(spark, "consolidated_by_period")
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    master = load_master(spark, tables_dir)
    first_run = consolidate(expense_lines(lines.where(F.col("landed_at") < instant(lines, cutoff))), master)
    write_partitions(first_run, table)
    touched = reconsolidate_changed(lines, master, table, cutoff)
    marks = touched.withColumn("rewritten", F.lit(True))
    final = join_periods(read_partitioned(spark, table), marks, "left")
    return final.select(*CONSOLIDATED_COLUMNS, F.coalesce("rewritten", F.lit(False)).alias("rewritten"))


DIM_COLUMNS = ("entity_id", *REGISTRY_COLUMNS)
DIM_SCHEMA = StructType([StructField(c, StringType()) for c in (*DIM_COLUMNS, "action")])


def merge_dimension(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by ``entity_id``: new keys inserted, existing keys overwritten with the
    update, keys absent from the update kept. ``action`` says what happened."""
    t = target.select("entity_id", *[F.col(c).alias(f"t_{c}") for c in REGISTRY_COLUMNS], F.lit(True).alias("in_target"))
    u = updates.select("entity_id", *[F.col(c).alias(f"u_{c}") for c in REGISTRY_COLUMNS], F.lit(True).alias("in_update"))
    both = t.join(u, "entity_id", "full_outer")
    changed = None
    for c in REGISTRY_COLUMNS:
        diff = ~F.col(f"t_{c}").eqNullSafe(F.col(f"u_{c}"))
        changed = diff if changed is None else changed | diff
    action = (
        F.when(F.col("in_target").isNull(), F.lit("inserted"))
        .when(F.col("in_update").isNotNull() & changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    values = [
        F.when(F.col("in_update").isNotNull(), F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
        for c in REGISTRY_COLUMNS
    ]
    return both.select("entity_id", *values, action.alias("action"))


def merge_snapshot(store: str, snapshot: DataFrame) -> DataFrame:
    """Merges a registry snapshot into the dimension stored in the folder ``store``.

    Every merge writes the next version, so readers never see a half-written one. Operators
    that the snapshot lacks stay. Returns the new version with the ``action`` per operator.
    """
    spark = snapshot.sparkSession
    add_batch(merge_dimension(read_batches(spark, store, DIM_SCHEMA, latest=True), snapshot), store)
    return read_batches(spark, store, DIM_SCHEMA, latest=True)


def upsert_operator_dim(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges the cancelled registry alone, then both registries, into the stored dimension.
    Merging the same snapshot again changes no value."""
    store = store_dir or run_dir(spark, "operator_dim")
    active = tables.read_table(spark, tables_dir, tables.OPERATORS_ACTIVE)
    cancelled = tables.read_table(spark, tables_dir, tables.OPERATORS_CANCELLED)
    merge_snapshot(store, build_master(active.limit(0), cancelled).select(*DIM_COLUMNS))
    return merge_snapshot(store, build_master(active, cancelled).select(*DIM_COLUMNS))


_Y, _Q = period_sql("archive")

MERGE_CONSOLIDATED_PERIODS_SQL = with_consolidated(
    f""", changed AS (
  SELECT DISTINCT {_Y} AS year, {_Q} AS quarter FROM ledger_lines
  WHERE landed_at >= TIMESTAMP '2020-01-01 00:00:00' AND {_Y} IS NOT NULL
    AND regexp_matches(description, 'EVENTO|SINISTRO', 'i'))
SELECT f.*, (c.year IS NOT NULL) AS rewritten FROM flagged f LEFT JOIN changed c USING (year, quarter)"""
)

UPSERT_OPERATOR_DIM_SQL = f"""WITH {MASTER_CTE},
cancelled_only AS (
  SELECT entity_id, tax_id, legal_name, category, state FROM registry_lines
  WHERE file_rank = 2 AND entity_id IS NOT NULL AND entity_id <> ''
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY row_no) = 1)
SELECT m.entity_id, m.tax_id, m.legal_name, m.category, m.state,
       CASE WHEN c.entity_id IS NULL THEN 'inserted'
            WHEN m.tax_id IS DISTINCT FROM c.tax_id OR m.legal_name IS DISTINCT FROM c.legal_name
              OR m.category IS DISTINCT FROM c.category OR m.state IS DISTINCT FROM c.state THEN 'updated'
            ELSE 'unchanged' END AS action
FROM master m LEFT JOIN cancelled_only c USING (entity_id)"""

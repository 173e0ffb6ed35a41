"""Operator registries: the active and cancelled files merged into one master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.keys import trim_all

REGISTRY_COLUMNS = ("tax_id", "legal_name", "category", "state")
SOURCES = (("active", 1), ("cancelled", 2))


def registry_lines(active: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Bag union of both registries with the key trimmed and the file order recorded.

    Columns: ``entity_id`` (trimmed), the four registry columns as stored, ``source``,
    ``file_rank`` (1 active, 2 cancelled) and ``row_no``.
    """
    parts = []
    for (source, rank), df in zip(SOURCES, (active, cancelled)):
        parts.append(
            df.select(
                trim_all(F.col("entity_id")).alias("entity_id"),
                *REGISTRY_COLUMNS,
                F.lit(source).alias("source"),
                F.lit(rank).alias("file_rank"),
                "row_no",
            )
        )
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _first_line(order: Column, *values: str) -> Column:
    """The values of the line with the smallest ``order`` in each group.

    ``min_by`` aggregates partially on the map side, so one key with a huge number of
    lines never has to be gathered and sorted in one task.
    """
    return F.min_by(F.struct(*values), order)


def build_master(active: DataFrame, cancelled: DataFrame) -> DataFrame:
    """One record per trimmed key: the first line in file order, active before cancelled.

    Keys are compared as exact strings after trimming, so ``1017`` and ``001017`` are
    different operators. Values are copied as stored, nulls included.
    Columns: ``entity_id, tax_id, legal_name, category, state, source``.
    """
    lines = registry_lines(active, cancelled).where(
        F.col("entity_id").isNotNull() & (F.col("entity_id") != "")
    )
    first = lines.groupBy("entity_id").agg(
        _first_line(F.struct("file_rank", "row_no"), *REGISTRY_COLUMNS, "source").alias("first")
    )
    return first.select("entity_id", *[f"first.{c}" for c in (*REGISTRY_COLUMNS, "source")])


def duplicate_keys(active: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Keys on two or more lines across both files, with the number of distinct records."""
    lines = registry_lines(active, cancelled).where(
        F.col("entity_id").isNotNull() & (F.col("entity_id") != "")
    )
    record = F.struct(*REGISTRY_COLUMNS)
    return (
        lines.groupBy("entity_id")
        .agg(
            F.count_if(F.col("file_rank") == 1).alias("active_rows"),
            F.count_if(F.col("file_rank") == 2).alias("cancelled_rows"),
            F.count("*").alias("lines"),
            F.count_distinct(record).alias("distinct_records"),
        )
        .where(F.col("lines") >= 2)
        .select("entity_id", "active_rows", "cancelled_rows", "distinct_records")
    )


def conflicts(active: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per key present in both files, the columns whose first-line values differ."""
    lines = registry_lines(active, cancelled)
    firsts = lines.where(F.col("entity_id").isNotNull()).groupBy("entity_id", "file_rank").agg(
        _first_line(F.col("row_no"), *REGISTRY_COLUMNS).alias("first")
    )
    act = firsts.where("file_rank = 1").select("entity_id", F.col("first").alias("a"))
    can = firsts.where("file_rank = 2").select("entity_id", F.col("first").alias("c"))
    both = act.join(can, "entity_id")
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"a.{c}").alias("active_value"),
                F.col(f"c.{c}").alias("cancelled_value"),
            )
            for c in REGISTRY_COLUMNS
        ]
    )
    return (
        both.select("entity_id", F.explode(pairs).alias("p"))
        .select("entity_id", "p.*")
        .where(~F.col("active_value").eqNullSafe(F.col("cancelled_value")))
    )

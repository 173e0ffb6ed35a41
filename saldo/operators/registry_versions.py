"""Operators over time: what each delivery of the registries says, and the versions of
every operator that follow from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.keys import trim_all
from saldo.operators.registry import REGISTRY_COLUMNS

VERSION_COLUMNS = ("entity_id", "version", *REGISTRY_COLUMNS, "valid_from", "valid_to")


def delivered_states(records: DataFrame) -> DataFrame:
    """``(entity_id, valid_from)`` and the registry columns: one record per operator and
    delivery, active before cancelled, then by path and record number."""
    keyed = records.withColumn("entity_id", trim_all(F.col("entity_id"))).where("entity_id != ''")
    first = F.min_by(F.struct(*REGISTRY_COLUMNS), F.struct("source", "path", "record_no")).alias("first")
    return keyed.groupBy("entity_id", F.col("delivered_at").alias("valid_from")).agg(first).select("entity_id", "valid_from", "first.*")


def operator_versions(states: DataFrame) -> DataFrame:
    """VERSION_COLUMNS: a version opens where a state differs from the one before it.

    A window holds one row per delivery of an operator. Earlier versions may be given as
    states, so new deliveries can be merged with stored versions.
    """
    in_time = Window.partitionBy("entity_id").orderBy("valid_from")
    state = F.struct(*REGISTRY_COLUMNS)
    opened = states.withColumn("opens", ~state.eqNullSafe(F.lag(state).over(in_time))).where("opens")
    numbered = opened.withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    return numbered.select(*VERSION_COLUMNS)


def identify_by_quarter(sums: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds the registry columns that each operator had when the quarter ended, or its
    first known ones. An operator's versions, at most one per delivery, join as one row."""
    version = F.struct("version", "valid_from", *REGISTRY_COLUMNS)
    histories = versions.groupBy("entity_id").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    next_quarter = F.add_months(F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1)), 3).cast("timestamp")
    past = F.filter("versions", lambda v: v["valid_from"] < next_quarter)
    known = F.coalesce(F.try_element_at(past, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    joined = sums.join(histories, "entity_id", "left").withColumn("known", known)
    return joined.select(*sums.columns, *(F.col(f"known.{c}").alias(c) for c in REGISTRY_COLUMNS))

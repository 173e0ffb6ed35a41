"""Subtotals of the consolidated table, and small summaries that answer any range of quarters."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.periods import period_key

TOTAL_TYPE = "decimal(38,2)"
ENTITY_BITS = 14  # 2^14 registers: counts of distinct operators are off by less than 1% as a rule
MEDIAN_SIZE = 400  # items kept per level: ranks are off by less than 1% as a rule


def expense_cube(consolidated: DataFrame) -> DataFrame:
    """Every subtotal by state, category and time (quarter, year or all) in one aggregation.

    A dimension that a subtotal leaves out is null.
    """
    ways = [[*state, *category, *time] for state, category, time in product((["state"], []), (["category"], []), (["year", "quarter"], ["year"], []))]
    amount = F.coalesce("amount", F.lit(0))
    return consolidated.groupingSets([[F.col(c) for c in way] for way in ways], "state", "category", "year", "quarter").agg(
        F.sum(amount).cast(TOTAL_TYPE).alias("amount"),
        F.sum(F.when(F.col("conforming"), amount).otherwise(0)).cast(TOTAL_TYPE).alias("conforming_amount"),
        F.count_distinct("entity_id").alias("entities"),
        F.count(F.lit(1)).alias("operator_quarters"),
    )


def period_summaries(consolidated: DataFrame) -> DataFrame:
    """One row per state and quarter with its exact total and mergeable sketches of its
    operators and amounts. Its size depends on states and quarters alone."""
    return consolidated.groupBy("state", period_key(F.col("year"), F.col("quarter")).alias("period")).agg(
        F.sum(F.coalesce("amount", F.lit(0))).cast(TOTAL_TYPE).alias("amount"),
        F.count("amount").alias("amounts"),
        F.hll_sketch_agg("entity_id", F.lit(ENTITY_BITS)).alias("entity_sketch"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(MEDIAN_SIZE)).alias("amount_sketch"),
    )


def period_ranges(summaries: DataFrame) -> DataFrame:
    """Total, operators and median of every state and range of quarters, from the stored
    ``period_summaries`` alone.

    For each first quarter the summaries are merged one after another, so a range costs one
    merge however long it is. A merged row also answers the ranges that end before the
    state's next quarter.
    """
    # Archive names allow 400 periods at most.
    known = F.array(*(F.lit(r["period"]) for r in summaries.select("period").distinct().orderBy("period").collect())).cast("array<int>")
    starts = summaries.withColumn("from_period", F.explode(F.filter(known, lambda p: p <= F.col("period"))))
    order = Window.partitionBy("state", "from_period").orderBy("period")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.select(
        "state", "from_period", "period",
        F.lead("period").over(order).alias("next"),
        F.sum("amount").over(so_far).cast(TOTAL_TYPE).alias("amount"),
        F.sum("amounts").over(so_far).alias("amounts"),
        F.hll_union_agg("entity_sketch").over(so_far).alias("entity_sketch"),
        F.kll_merge_agg_double("amount_sketch").over(so_far).alias("amount_sketch"),
    )
    answered = merged.select(
        "state", "from_period", "period", "next", "amount",
        F.hll_sketch_estimate("entity_sketch").cast("double").alias("entities"),
        F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_sketch", F.lit(0.5))).alias("median"),
    )
    ends = F.filter(known, lambda p: (p >= F.col("period")) & (F.col("next").isNull() | (p < F.col("next"))))
    return answered.select("state", "from_period", F.explode(ends).alias("to_period"), "amount", "entities", "median")

"""Finds the registry key meant by a mistyped ledger key.

Deleting one character from two keys that are one typing error apart leaves a text they
share. So every key is listed under itself and under all its shortened forms, and equal
forms bring the candidates together without comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def padded(key: Column) -> Column:
    """Keys of one to six ASCII digits with leading zeros to six; others as they are."""
    return F.when(key.rlike(r"\A[0-9]{1,6}\z"), F.lpad(key, 6, "0")).otherwise(key)


def shortened(key: Column) -> Column:
    """Hashes of the key and of every text that deleting one character makes of it."""
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    less = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(key)), less))


def one_error(a: str, b: str) -> Column:
    """Whether one inserted, deleted, replaced or swapped character turns ``a`` into ``b``."""
    swaps = f"exists(sequence(1, length({a})), i -> concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)) = {b})"
    return F.expr(f"levenshtein({a}, {b}) = 1 or (length({a}) = length({b}) and levenshtein({a}, {b}) = 2 and {swaps})")


def repair_keys(unmatched: DataFrame, master: DataFrame) -> DataFrame:
    """Per unmatched key the registry keys it may stand for, and the one if there is one.

    Candidates are the keys equal to it once digits are padded, or else those one typing
    error away. ``unmatched`` has ``entity_id``, ``lines`` and ``total``; null and empty keys
    are left out. ``master`` has ``entity_id``.
    """
    broken = unmatched.where("entity_id != ''").select("entity_id", "lines", "total", padded(F.col("entity_id")).alias("broken"))
    good = master.select(F.col("entity_id").alias("candidate"), padded(F.col("entity_id")).alias("good")).distinct()
    forms = broken.select("entity_id", "broken", F.explode(shortened(F.col("broken"))).alias("form"))
    near = forms.join(good.select("candidate", "good", F.explode(shortened(F.col("good"))).alias("form")), "form")
    near = near.withColumn("same", F.col("broken") == F.col("good")).where(F.col("same") | one_error("broken", "good"))
    found = near.groupBy("entity_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("same"), F.col("candidate")))).alias("same"),
        F.array_sort(F.collect_set(F.when(~F.col("same"), F.col("candidate")))).alias("near"),
    )
    chosen = F.when(F.size("same") > 0, F.col("same")).otherwise(F.coalesce("near", F.array().cast("array<string>")))
    listed = broken.join(found, "entity_id", "left").select("entity_id", chosen.alias("candidates"), "lines", "total")
    return listed.select("entity_id", "candidates", F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("repaired_id"), "lines", "total")

"""Statistical screening of operators: made-up amounts and lasting changes of level."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from math import lcm, log, log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import materialize

FEWEST_AMOUNTS = 110  # the rarest first digit is then expected five times
FALSE_DISCOVERIES = 0.01
SHORTEST_LEVEL = 4  # quarters that make a level a lasting one


def first_digits(amounts: DataFrame) -> DataFrame:
    """``(entity_id, amounts, digits, chi_square)``: how often each first digit occurs among
    an operator's non-zero amounts, and how far that is from Benford's law.

    Operators with fewer than ``FEWEST_AMOUNTS`` amounts cannot be tested and are left out.
    """
    digit = F.left(F.ltrim(F.col("amount").cast("string"), F.lit("-0.")), F.lit(1))
    digits = amounts.where("entity_id is not null and amount != 0").select("entity_id", digit.alias("digit"))
    counts = digits.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("amounts"), F.array(*(F.count_if(F.col("digit") == str(d)) for d in range(1, 10))).alias("digits")
    )
    distance = F.lit(0.0)
    for d in range(1, 10):
        expected = F.col("amounts") * log10(1 + 1 / d)
        distance += (F.col("digits")[d - 1] - expected) * (F.col("digits")[d - 1] - expected) / expected
    return counts.where(F.col("amounts") >= FEWEST_AMOUNTS).withColumn("chi_square", distance)


def flag_unlikely(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Adds ``flagged``: whether the Benjamini-Hochberg procedure rejects the row.

    Its limit is the largest p that is at most ``rate`` times the share of rows up to it. It
    is reached from above: each pass counts the rows up to the limit, which lowers it, until
    nothing changes. So no task has to rank all rows.
    """
    half = F.col("chi_square") / 2
    # The tail of a chi-square variable with eight degrees of freedom.
    tail = F.exp(-half) * (1 + half + half * half / 2 + half * half * half / 6)
    rows = materialize(tested.withColumn("p", tail))
    every = rejected = rows.count()
    limit = rate
    while every and (left := rows.where(F.col("p") <= limit).count()) < rejected:
        rejected, limit = left, rate * left / every
    return rows.withColumn("flagged", (F.col("p") <= limit) & F.lit(rejected > 0)).drop("p")


def cut_levels(amounts: Sequence[int]) -> list[tuple[int, int, float]]:
    """Cuts a series into levels ``(start, length, mean)`` at the least total cost.

    A cut's cost is the sum of squared distances from each level's mean, plus
    ``2 * ln(n) * variance`` per level. Ties go to fewer levels, then to earlier cuts.
    Costs are whole multiples of a common unit, so equal costs compare as equal.
    """
    n = len(amounts)
    sums = list(accumulate(amounts, initial=0))
    squares = list(accumulate((a * a for a in amounts), initial=0))
    unit = lcm(*range(1, n + 1))

    def spread(start: int, end: int) -> int:
        return unit * (squares[end] - squares[start]) - unit // (end - start) * (sums[end] - sums[start]) ** 2

    starts: tuple[int, ...] = (0,)
    if n >= 2 * SHORTEST_LEVEL:
        per_level = round(Fraction(2 * log(n)) * spread(0, n) / (n - 1))
        best: dict[int, tuple[int, int, tuple[int, ...]]] = {0: (0, 0, ())}
        for end in range(SHORTEST_LEVEL, n + 1):
            best[end] = min(
                (cost + spread(start, end) + per_level, levels + 1, (*before, start))
                for start, (cost, levels, before) in best.items()
                if end - start >= SHORTEST_LEVEL
            )
        starts = best[n][2]
    return [(a, b - a, (sums[b] - sums[a]) / (b - a)) for a, b in zip(starts, (*starts[1:], n), strict=True)]


def expense_levels(sums: DataFrame) -> DataFrame:
    """The lasting levels of each operator's quarterly amounts, one row per level.

    ``sums`` has one row per operator and quarter. A series has one value per quarter at
    most, so it fits a row. Null keys and amounts take no part.
    """
    # The helper works on whole cents; only its short result leaves it.
    levels = F.udf(cut_levels, "array<struct<start int, quarters long, cents double>>", useArrow=True)
    point = F.struct("year", "quarter", (F.col("amount") * 100).cast("long").alias("cents"))
    series = sums.where("entity_id is not null and amount is not null").groupBy("entity_id").agg(F.array_sort(F.collect_list(point)).alias("points"))
    cut = series.withColumn("levels", levels(F.col("points.cents")))
    rows = cut.select("entity_id", "points", "levels", F.posexplode("levels").alias("at", "level"))
    first, mean = F.col("points")[F.col("level.start")], F.col("level.cents") / 100
    return rows.select(
        "entity_id", (F.col("at") + 1).alias("segment"), first["year"].alias("year"), first["quarter"].alias("quarter"), "level.quarters",
        mean.alias("mean"), F.when(F.col("at") > 0, mean - F.get("levels", F.col("at") - 1)["cents"] / 100).alias("change"),
    )

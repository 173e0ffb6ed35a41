"""Every figure that was ever published for an operator's quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.accounts import GROUP


def expense_versions(expenses: DataFrame, archives: DataFrame) -> DataFrame:
    """The versions of each operator's quarterly sum, with the time each was valid.

    ``archives``: ``(archive, year, quarter, landed_at)``. A quarter's archives apply in
    landing order, each replacing the quarter whole. A version lasts as long as following
    archives give the same sum; a sum that an archive lacks ends there.
    """
    order = Window.partitionBy("year", "quarter").orderBy("landed_at", "archive")
    placed = archives.select("archive", "landed_at", F.row_number().over(order).alias("at"), F.lead("landed_at").over(order).alias("replaced_at"))
    sums = expenses.groupBy(*GROUP, "archive").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), F.count_if(F.col("amount") != 0).alias("kept"))

    published = Window.partitionBy(*GROUP).orderBy("at")
    stood = F.when(F.lag("at").over(published) == F.col("at") - 1, F.lag("amount").over(published))
    rows = sums.where("kept > 0").join(placed, "archive").withColumn("stood", stood)
    opens = F.col("stood").isNull() | (F.col("stood") != F.col("amount"))
    rows = rows.withColumn("version", F.sum(opens.cast("int")).over(published).cast("int"))
    return rows.groupBy(*GROUP, "version").agg(
        F.first("amount").alias("amount"),
        F.min_by(F.col("amount") - F.coalesce("stood", F.lit(0)), "at").cast("decimal(38,2)").alias("change"),
        F.min_by("archive", "at").alias("archive"),
        F.min_by("landed_at", "at").alias("valid_from"),
        F.max_by("replaced_at", "at").alias("valid_to"),
    )

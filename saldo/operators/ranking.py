"""Top-k and paging helpers that never sort a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGE_SIZE = 100


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of ``k``
    rows per partition; the rank is then numbered over those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group. Spark applies the rank limit before the
    shuffle as well (``WindowGroupLimit``), so a hot group sends at most ``k`` rows per
    task."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    page: int = 1,
    limit: int = 10,
    max_limit: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """One 1-based page of ``df`` in ``order`` (which must be a total order).

    Adds ``position`` (1-based over the whole result), ``total_items`` (all rows) and
    ``total_pages = ceil(total_items / limit)``. A page past the end is empty.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}")
    start = (page - 1) * limit
    rows = df.orderBy(*order).offset(start).limit(limit)
    total = df.select(F.count(F.lit(1))).scalar()
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(start)
    return rows.withColumns(
        {
            "position": position.cast("int"),
            "total_items": total,
            "total_pages": F.ceil(total / F.lit(limit)).cast("int"),
        }
    )

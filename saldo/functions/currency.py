"""Display formatting of money in Brazilian reais."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "


def format_brl(amount: Column) -> Column:
    """``R$ 1.234,56`` with a no-break space; ``-R$ 1.234,50`` for negatives; null shows
    as ``R$ 0,00``.

    The value is rounded half away from zero first, because ``format_number`` alone
    rounds half to even.
    """
    magnitude = F.format_number(F.round(F.abs(amount), 2), 2)
    brazilian = F.translate(magnitude, ",.", ".,")
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNull(), F.lit(f"R${NBSP}0,00")).otherwise(
        F.concat(sign, F.lit(f"R${NBSP}"), brazilian)
    )

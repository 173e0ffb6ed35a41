"""Money as written in the ledgers: Brazilian decimal text such as ``-1.234.567,89``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.keys import trim_all

AMOUNT_TYPE = DecimalType(18, 2)
MEAN_TYPE = DecimalType(15, 2)

# Characters a cleaned amount may hold: ASCII digits, signs, the decimal point and the
# exponent mark. The decimal cast validates the arrangement; this set keeps it from
# accepting non-ASCII digits.
_NUMBER_CHARS = "0123456789+-.eE"


def clean_amount_text(text: Column) -> Column:
    """Trims, removes every ``.`` (thousands mark) and turns ``,`` into the decimal point."""
    return F.translate(F.translate(trim_all(text), ".", ""), ",", ".")


def parse_amount(text: Column) -> Column:
    """Parses ledger amount text into ``decimal(18,2)``, rounding half up.

    ``1.234,56`` gives 1234.56 and ``1e3`` gives 1000.00. Since every dot is removed,
    English-formatted ``1234.56`` reads as 123456.00. Empty text, letters, currency
    signs, parentheses, NaN, infinity and values with more than 16 integer digits
    give null.
    """
    return parse_clean_amount(clean_amount_text(text))


def parse_clean_amount(cleaned: Column) -> Column:
    """Second half of ``parse_amount``, for text already passed through
    ``clean_amount_text`` (select the cleaned text first so it is computed once)."""
    return F.when(F.translate(cleaned, _NUMBER_CHARS, "") == "", cleaned.try_cast(AMOUNT_TYPE))


def parse_dot_decimal(text: Column) -> Column:
    """Parses text that already uses ``.`` as the decimal mark (the consolidated export)."""
    return parse_clean_amount(trim_all(text))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Rounds decimals half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, places)

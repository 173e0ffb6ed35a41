"""CNPJ (Brazilian company tax number) validation as native column expressions.

The check is written as one SQL expression over a named column, so building it costs
a single call into the JVM and it still compiles into the surrounding generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tax_id_digits(tax_id: Column) -> Column:
    """The tax id with every character other than an ASCII digit removed."""
    return F.regexp_replace(tax_id, "[^0-9]", "")


def _digit(digits: str, position: int) -> str:
    return f"(ascii(substring({digits}, {position}, 1)) - 48)"


def _check_digit(digits: str, count: int) -> str:
    """Check digit over the first ``count`` digits.

    Weights cycle 2, 3, ..., 9, 2, ... from the rightmost digit leftwards;
    ``r = sum mod 11``; the digit is 0 when ``r < 2``, else ``11 - r``.
    """
    total = " + ".join(f"{_digit(digits, i + 1)} * {2 + (count - 1 - i) % 8}" for i in range(count))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def problem_sql(column: str) -> str:
    tax_id = f"`{column}`"
    d = f"regexp_replace({tax_id}, '[^0-9]', '')"
    return (
        f"CASE WHEN {tax_id} IS NULL THEN 'null' "
        f"WHEN length({d}) <> 14 THEN 'wrong_length' "
        f"WHEN {d} = repeat(substring({d}, 1, 1), 14) THEN 'repeated_digit' "
        f"WHEN {_digit(d, 13)} <> {_check_digit(d, 12)} OR {_digit(d, 14)} <> {_check_digit(d, 13)} "
        "THEN 'check_digit' END"
    )


def tax_id_problem(column: str) -> Column:
    """Why the tax id in ``column`` is invalid, or null when it is valid.

    ``null``: no value. ``wrong_length``: not exactly 14 digits once formatting is
    removed. ``repeated_digit``: all 14 digits equal. ``check_digit``: digit 13 does
    not check the first 12, or digit 14 the first 13.
    """
    return F.expr(problem_sql(column))


def tax_id_valid(column: str) -> Column:
    """True for a well-formed CNPJ with both check digits right; null is false."""
    return F.expr(f"({problem_sql(column)}) IS NULL")


def tax_id_root(tax_id: Column) -> Column:
    """The first eight digits (the company root shared by its branches), or null
    unless the tax id has exactly 14 digits."""
    digits = tax_id_digits(tax_id)
    return F.when(F.length(digits) == 14, F.substring(digits, 1, 8))

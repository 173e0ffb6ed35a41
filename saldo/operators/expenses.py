"""From raw ledger lines to the consolidated, quality-flagged expense table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from saldo.functions.amounts import AMOUNT_TYPE, clean_amount_text, parse_clean_amount
from saldo.functions.keys import has_text, trim_all
from saldo.functions.periods import archive_period, period_from_texts, period_texts
from saldo.functions.tax_ids import tax_id_valid
from saldo.operators.registry import REGISTRY_COLUMNS

# Account descriptions that mark claims expenses (events and claims), matched anywhere
# in the description, ignoring case.
EXPENSE_KEYWORDS = ("EVENTO", "SINISTRO")

# Values written for operators the registry does not know.
PLACEHOLDERS = {
    "tax_id": "NAO_ENCONTRADO",
    "legal_name": "OPERADORA_NAO_IDENTIFICADA",
    "category": "DESCONHECIDA",
    "state": "XX",
}

CONSOLIDATED_COLUMNS = (
    "entity_id", "tax_id", "legal_name", "category", "state", "year", "quarter", "amount",
    "tax_id_ok", "name_ok", "amount_ok", "conforming",
)
CONSOLIDATED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in CONSOLIDATED_COLUMNS[:5]]
    + [StructField("year", IntegerType()), StructField("quarter", IntegerType()), StructField("amount", AMOUNT_TYPE)]
    + [StructField(c, BooleanType(), False) for c in CONSOLIDATED_COLUMNS[8:]]
)


def keyword_pattern(keywords: Sequence[str] = EXPENSE_KEYWORDS) -> str:
    return "(?iu)" + "|".join(re.escape(k) for k in keywords)


def expense_lines(
    lines: DataFrame,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
    archive_col: str = "archive",
    key_col: str = "reg_ans",
    keep: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Keeps claims-expense lines of archives whose name yields a period.

    Duplicated lines stay. The key is trimmed; null and zero amounts and null keys are
    kept here (``drop_empty_amounts`` removes them before summing).
    Columns: ``archive, row_no, entity_id, year, quarter, amount`` and any ``keep``
    columns of the raw lines. ``lenient`` reads periods with the lenient archive-name rule.
    """
    year_text, quarter_text = period_texts(F.col(archive_col), lenient)
    # Texts are extracted and cleaned in one projection and typed in the next, so each
    # regular expression and each cleaning step runs once per line.
    texts = lines.where(F.col("description").rlike(keyword_pattern(keywords))).select(
        F.col(archive_col).alias("archive"),
        "row_no",
        trim_all(F.col(key_col)).alias("entity_id"),
        year_text.alias("year_text"),
        quarter_text.alias("quarter_text"),
        clean_amount_text(F.col("amount_text")).alias("amount_clean"),
        *keep,
    )
    year, quarter = period_from_texts(F.col("year_text"), F.col("quarter_text"))
    typed = texts.select(
        "archive", "row_no", "entity_id", year.alias("year"), quarter.alias("quarter"),
        parse_clean_amount(F.col("amount_clean")).alias("amount"),
        *keep,
    )
    return typed.where(F.col("year").isNotNull())


def drop_empty_amounts(df: DataFrame) -> DataFrame:
    """Drops null and zero amounts; negatives stay."""
    return df.where(F.col("amount") != 0)


def sum_by_operator_quarter(expenses: DataFrame) -> DataFrame:
    """Exact sum per ``(entity_id, year, quarter)`` over lines with a non-zero amount;
    a null key is one group per period.

    Null and zero amounts add nothing to a sum, so instead of filtering lines first
    (which would evaluate the amount parse twice) the aggregate counts the kept lines
    and groups without any are dropped: the same result as ``drop_empty_amounts``
    followed by a sum. Runs as a partial (map-side) plus final hash aggregate, so a key
    that files a third of all lines is pre-summed in every task before the shuffle.
    """
    return (
        expenses.groupBy("entity_id", "year", "quarter")
        .agg(F.sum("amount").try_cast(AMOUNT_TYPE).alias("amount"), F.count_if(F.col("amount") != 0).alias("kept"))
        .where(F.col("kept") > 0)
        .drop("kept")
    )


def enrich(sums: DataFrame, master: DataFrame) -> DataFrame:
    """Left join to the registry master (null keys never match), then placeholders.

    Summing before the join is equivalent, because each key matches at most one
    master record, and it shrinks the join input to one row per operator-quarter.
    """
    dim = master.select("entity_id", *REGISTRY_COLUMNS)
    return sums.join(dim, "entity_id", "left").fillna(PLACEHOLDERS)


def add_quality_flags(df: DataFrame) -> DataFrame:
    """Adds ``tax_id_ok``, ``name_ok``, ``amount_ok`` and their conjunction ``conforming``.

    Flags mark rows; they never drop them.
    """
    return df.withColumns(
        {
            "tax_id_ok": tax_id_valid("tax_id"),
            "name_ok": has_text(F.col("legal_name")),
            "amount_ok": F.coalesce(F.col("amount") > 0, F.lit(False)),
        }
    ).withColumn("conforming", F.col("tax_id_ok") & F.col("name_ok") & F.col("amount_ok"))


def sum_lines_by_operator_quarter(
    lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS, lenient: bool = False
) -> DataFrame:
    """``sum_by_operator_quarter`` straight from raw ledger lines.

    Lines are first summed per (operator key, archive) with a partial aggregate; the
    period is then read from the archive name of those few rows, and the sums are
    added up per period. Decimal sums are exact, so the result equals summing the
    expense lines directly, while the archive-name patterns run once per
    (operator, archive) rather than once per line.
    """
    texts = lines.where(F.col("description").rlike(keyword_pattern(keywords))).select(
        "archive",
        trim_all(F.col("reg_ans")).alias("entity_id"),
        clean_amount_text(F.col("amount_text")).alias("amount_clean"),
    )
    amounts = texts.select("archive", "entity_id", parse_clean_amount(F.col("amount_clean")).alias("amount"))
    per_archive = amounts.groupBy("entity_id", "archive").agg(
        F.sum("amount").alias("amount"), F.count_if(F.col("amount") != 0).alias("kept")
    )
    year, quarter = archive_period(F.col("archive"), lenient)
    dated = per_archive.select("entity_id", year.alias("year"), quarter.alias("quarter"), "amount", "kept").where(
        F.col("year").isNotNull()
    )
    return (
        dated.groupBy("entity_id", "year", "quarter")
        .agg(F.sum("amount").try_cast(AMOUNT_TYPE).alias("amount"), F.sum("kept").alias("kept"))
        .where(F.col("kept") > 0)
        .drop("kept")
    )


def consolidate_lines(
    lines: DataFrame, master: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS, lenient: bool = False
) -> DataFrame:
    """Raw ledger lines and master to the consolidated table (see ``consolidate``)."""
    return (
        sum_lines_by_operator_quarter(lines, keywords, lenient)
        .transform(lambda sums: enrich(sums, master))
        .transform(add_quality_flags)
        .select(*CONSOLIDATED_COLUMNS)
    )


def consolidate(expenses: DataFrame, master: DataFrame) -> DataFrame:
    """Expense lines and master to the consolidated table, one row per operator-quarter."""
    return (
        expenses.transform(sum_by_operator_quarter)
        .transform(lambda sums: enrich(sums, master))
        .transform(add_quality_flags)
        .select(*CONSOLIDATED_COLUMNS)
    )

"""The browsing service's queries: operator directory, search, lookup and history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.amounts import AMOUNT_TYPE
from saldo.functions.periods import period_key
from saldo.operators.ranking import paginate

DIRECTORY_COLUMNS = ("tax_id", "legal_name", "entity_id", "category", "state")
def directory_order():
    return (F.col("legal_name").asc_nulls_last(), F.col("tax_id").asc_nulls_last())


def _first_entry():
    """The first row of a tax id by year, quarter, name, tax id and key (nulls last)."""
    first_order = F.struct(
        "year", "quarter", "legal_name", "tax_id", F.col("entity_id").isNull(), "entity_id"
    )
    return F.min_by(F.struct("legal_name", "entity_id", "category", "state"), first_order).alias("first")


def entity_directory(consolidated: DataFrame) -> DataFrame:
    """One entry per tax id (unmatched operators share the placeholder entry), from its
    first consolidated row by year, quarter, name, tax id and key; sorted by name.

    ``min_by`` picks the first row with a partial aggregate, so a tax id with many rows
    is never gathered into one task.
    """
    first = consolidated.groupBy("tax_id").agg(_first_entry())
    return first.select("tax_id", "first.legal_name", "first.entity_id", "first.category", "first.state").orderBy(
        *directory_order()
    )


def search_directory(directory: DataFrame, term: str = "", regex: bool = False) -> DataFrame:
    """Rows whose lower-cased name contains the lower-cased term, or whose tax id
    contains it. Literal by default; with ``regex=True`` the term is a Java regular
    expression searched anywhere (an invalid pattern raises)."""
    if regex:
        # Fail fast on an invalid pattern, compiled by the same (Java) engine that runs it.
        directory.sparkSession.range(1).select(F.lit("").rlike(term)).collect()
        cond = F.lower(F.col("legal_name")).rlike(term) | F.col("tax_id").rlike(term)
    elif term == "":
        return directory
    else:
        cond = F.lower(F.col("legal_name")).contains(F.lower(F.lit(term))) | F.col("tax_id").contains(F.lit(term))
    return directory.where(F.coalesce(cond, F.lit(False)))


def search_page(directory: DataFrame, term: str, page: int, limit: int, regex: bool = False) -> DataFrame:
    found = search_directory(directory, term, regex)
    return paginate(found, directory_order(), page, limit).select(
        "position", *DIRECTORY_COLUMNS, "total_items", "total_pages"
    )


def lookup(directory: DataFrame, tax_id) -> DataFrame:
    """The entry whose tax id equals ``tax_id`` exactly (formatting is not ignored)."""
    value = tax_id if not isinstance(tax_id, str) else F.lit(tax_id)
    return directory.where(F.col("tax_id") == value).limit(1).select(*DIRECTORY_COLUMNS)


def tax_id_of(directory: DataFrame, entity_id: str):
    """Scalar subquery: the directory tax id of one operator key."""
    return directory.where(F.col("entity_id") == entity_id).select(F.min("tax_id")).scalar()


def history_page(consolidated: DataFrame, tax_id, page: int = 1, limit: int = 100) -> DataFrame:
    value = tax_id if not isinstance(tax_id, str) else F.lit(tax_id)
    rows = consolidated.where(F.col("tax_id") == value)
    order = [F.col("year").asc(), F.col("quarter").asc(), F.col("entity_id").asc_nulls_last()]
    return paginate(rows, order, page, limit).select(
        "position", "year", "quarter", "amount", "total_items", "total_pages"
    )


def entity_detail(consolidated: DataFrame) -> DataFrame:
    """Directory entries with a summary of all consolidated rows of their tax id, in
    one aggregation pass."""
    pk = period_key(F.col("year"), F.col("quarter"))
    summary = consolidated.groupBy("tax_id").agg(
        _first_entry(),
        F.count(F.lit(1)).alias("quarters"),
        F.min(pk).cast("int").alias("first_period"),
        F.max(pk).cast("int").alias("last_period"),
        F.sum("amount").try_cast(AMOUNT_TYPE).alias("total"),
        F.count_if(~F.col("conforming")).alias("non_conforming"),
    )
    return summary.select(
        "tax_id", "first.legal_name", "first.entity_id", "first.category", "first.state",
        "quarters", "first_period", "last_period", "total", "non_conforming",
    )


def entity_documents(consolidated: DataFrame) -> DataFrame:
    """Directory entries with their whole history as an array ordered by quarter and key."""
    row = F.struct("year", "quarter", F.col("entity_id").isNull().alias("no_key"), "entity_id", "amount")
    grouped = consolidated.groupBy("tax_id").agg(_first_entry(), F.sort_array(F.collect_list(row)).alias("rows"))
    history = F.transform("rows", lambda r: F.struct(r["year"].alias("year"), r["quarter"].alias("quarter"), r["amount"].alias("amount")))
    return grouped.select("tax_id", "first.legal_name", "first.entity_id", "first.category", "first.state", history.alias("history"))

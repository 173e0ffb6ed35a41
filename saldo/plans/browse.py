"""Browsing-service jobs: directory, search, lookup, history, detail cards and documents.

Each job can answer from a consolidated table that an earlier job stored: ``stored`` is its
folder. Without one the table is computed from the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import browse, name_index
from saldo.plans.ledger import load_consolidated
from saldo.plans.sql import with_consolidated
from saldo.session import materialize, run_dir

# The operator whose directory entry the lookup and history jobs show by default.
DEFAULT_ENTITY = "001017"


def load_served(spark: SparkSession, tables_dir: str, stored: str | None) -> DataFrame:
    return load_consolidated(spark, tables_dir) if stored is None else spark.read.parquet(stored)


def load_directory(spark: SparkSession, tables_dir: str, stored: str | None = None, reused: bool = False) -> DataFrame:
    """The operator directory; ``reused=True`` stores it once for jobs that read it twice
    (a page and its total, a lookup key and the lookup)."""
    directory = browse.entity_directory(load_served(spark, tables_dir, stored))
    return materialize(directory) if reused else directory


_DIRECTORY_CTE = """, directory AS (
  SELECT tax_id, legal_name, entity_id, category, state FROM flagged
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY year, quarter, legal_name, tax_id, entity_id NULLS LAST) = 1
)"""


def with_directory(select: str) -> str:
    return with_consolidated(f"{_DIRECTORY_CTE}\n{select}")


def entity_directory(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """One directory entry per tax id among operators with expenses, sorted by name."""
    return load_directory(spark, tables_dir, stored)


ENTITY_DIRECTORY_SQL = with_directory("SELECT * FROM directory ORDER BY legal_name, tax_id")


def search_entities(
    spark: SparkSession, tables_dir: str, term: str = "saúde", page: int = 1, limit: int = 10, stored: str | None = None
) -> DataFrame:
    """One page of directory entries whose name or tax id contains ``term`` literally."""
    return browse.search_page(load_directory(spark, tables_dir, stored, reused=True), term, page, limit)


def _page_sql(where: str, page: int, limit: int) -> str:
    return with_directory(
        f", hits AS (SELECT * FROM directory WHERE {where}) "
        "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY legal_name, tax_id) AS INTEGER) AS position, "
        "tax_id, legal_name, entity_id, category, state, (SELECT count(*) FROM hits) AS total_items, "
        f"CAST(ceil((SELECT count(*) FROM hits) / {limit}) AS INTEGER) AS total_pages FROM hits) "
        f"WHERE position > {(page - 1) * limit} AND position <= {page * limit}"
    )


SEARCH_ENTITIES_SQL = _page_sql(
    "coalesce(contains(lower(legal_name), 'saúde') OR contains(tax_id, 'saúde'), false)", 1, 10
)


def search_entities_regex(
    spark: SparkSession, tables_dir: str, pattern: str = "sa.de|odonto", page: int = 2, limit: int = 10, stored: str | None = None
) -> DataFrame:
    """One page of directory entries whose lower-cased name or tax id matches ``pattern``."""
    return browse.search_page(load_directory(spark, tables_dir, stored, reused=True), pattern, page, limit, regex=True)


SEARCH_ENTITIES_REGEX_SQL = _page_sql(
    "coalesce(regexp_matches(lower(legal_name), 'sa.de|odonto') OR regexp_matches(tax_id, 'sa.de|odonto'), false)", 2, 10
)


def lookup_entity(spark: SparkSession, tables_dir: str, tax_id: str | None = None, stored: str | None = None) -> DataFrame:
    """The directory entry with exactly this tax id (by default, that of operator 001017)."""
    directory = load_directory(spark, tables_dir, stored, reused=tax_id is None)
    key = tax_id if tax_id is not None else browse.tax_id_of(directory, DEFAULT_ENTITY)
    return browse.lookup(directory, key)


LOOKUP_ENTITY_SQL = with_directory(
    f"SELECT * FROM directory WHERE tax_id = (SELECT min(tax_id) FROM directory WHERE entity_id = '{DEFAULT_ENTITY}')"
)


def entity_history(
    spark: SparkSession, tables_dir: str, tax_id: str | None = None, page: int = 1, limit: int = 100, stored: str | None = None
) -> DataFrame:
    """One page of an operator's quarterly expenses by tax id, in period order."""
    consolidated = load_served(spark, tables_dir, stored)
    consolidated = materialize(consolidated) if stored is None else consolidated
    key = tax_id if tax_id is not None else browse.tax_id_of(browse.entity_directory(consolidated), DEFAULT_ENTITY)
    return browse.history_page(consolidated, key, page, limit)


ENTITY_HISTORY_SQL = with_directory(
    f", h AS (SELECT * FROM flagged WHERE tax_id = (SELECT min(tax_id) FROM directory WHERE entity_id = '{DEFAULT_ENTITY}')) "
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY year, quarter, entity_id NULLS LAST) AS INTEGER) AS position, "
    "year, quarter, amount, (SELECT count(*) FROM h) AS total_items, "
    "CAST(ceil((SELECT count(*) FROM h) / 100) AS INTEGER) AS total_pages FROM h) WHERE position <= 100"
)


def entity_detail(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Directory entries with a summary of their expense history."""
    return browse.entity_detail(load_served(spark, tables_dir, stored))


ENTITY_DETAIL_SQL = with_directory(
    ", s AS (SELECT tax_id, count(*) AS quarters, CAST(min(year*10+quarter) AS INTEGER) AS first_period, "
    "CAST(max(year*10+quarter) AS INTEGER) AS last_period, CAST(sum(amount) AS DECIMAL(18,2)) AS total, "
    "count(*) FILTER (WHERE NOT conforming) AS non_conforming FROM flagged GROUP BY tax_id) "
    "SELECT d.*, s.quarters, s.first_period, s.last_period, s.total, s.non_conforming FROM directory d JOIN s USING (tax_id)"
)


def publish_operator_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The service's full answer for every tax id: directory entry and expense history.

    Stores the consolidated table below ``output_dir`` in ``consolidated/``, where the other
    jobs can read it, and the documents made from it in ``documents/``.
    """
    out = output_dir or run_dir(spark, "operator_documents")
    load_consolidated(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/consolidated")
    documents = browse.entity_documents(spark.read.parquet(f"{out}/consolidated"))
    documents.write.mode("overwrite").parquet(f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


PUBLISH_OPERATOR_DOCUMENTS_SQL = with_directory(
    ", h AS (SELECT tax_id, list({'year': year, 'quarter': quarter, 'amount': amount} "
    "ORDER BY year, quarter, entity_id NULLS LAST) AS history FROM flagged GROUP BY tax_id) "
    "SELECT d.*, h.history FROM directory d JOIN h USING (tax_id)"
)


def search_name_index(
    spark: SparkSession,
    tables_dir: str,
    terms: tuple[str, ...] = ("saúde", "SÃO JOAQUIM", "ltda", "s.a", "vi", "0001", "/0001-", "saude"),
    index: str | None = None,
) -> DataFrame:
    """All directory entries that match each of many terms, found through a stored index.

    ``index`` is the folder of an index built before; without one it is built first.
    """
    if index is None:
        index = run_dir(spark, "name_index")
        name_index.build_name_index(load_directory(spark, tables_dir), index)
    return name_index.search_name_index(spark, index, terms)


SEARCH_NAME_INDEX_SQL = with_directory(
    ", terms AS (SELECT unnest(['saúde', 'SÃO JOAQUIM', 'ltda', 's.a', 'vi', '0001', '/0001-', 'saude']) AS term) "
    "SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY legal_name, tax_id) AS INTEGER) AS position, "
    "tax_id, legal_name, entity_id, category, state FROM directory, terms "
    "WHERE coalesce(contains(lower(legal_name), lower(term)), false) OR coalesce(contains(tax_id, term), false)"
)

"""Audit jobs over the raw inputs and the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.operators import audits, key_repair, registry
from saldo.operators.expenses import expense_lines
from saldo.plans.ledger import load_expense_lines, load_master
from saldo.plans.sql import (
    EXPENSE_LINES_CTE, MASTER_CTE, REGISTRY_LINES_CTE, amount_sql, period_sql, tax_problem_sql, trim_sql,
)


def _registries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        tables.read_table(spark, tables_dir, tables.OPERATORS_ACTIVE),
        tables.read_table(spark, tables_dir, tables.OPERATORS_CANCELLED),
    )


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LEDGER_LINES)


def audit_registry_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry tax id with the reason it fails validation."""
    return audits.audit_tax_ids(*_registries(spark, tables_dir))


AUDIT_REGISTRY_TAX_IDS_SQL = f"""
WITH r AS (SELECT 'active' AS source, row_no, entity_id, tax_id FROM operators_active
           UNION ALL SELECT 'cancelled', row_no, entity_id, tax_id FROM operators_cancelled)
SELECT source, row_no, entity_id, tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
       {tax_problem_sql('tax_id')} AS problem, ({tax_problem_sql('tax_id')}) IS NULL AS tax_id_ok FROM r"""


def parse_amount_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every distinct closing-balance text parses."""
    return audits.amount_text_review(_lines(spark, tables_dir))


PARSE_AMOUNT_TEXTS_SQL = (
    f"SELECT amount_text, count(*) AS lines, {amount_sql('amount_text')} AS amount FROM ledger_lines GROUP BY amount_text"
)


def amount_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, expense lines without usable money and why."""
    return audits.amount_failures(_expense_lines_with_text(_lines(spark, tables_dir)))


def _expense_lines_with_text(lines: DataFrame) -> DataFrame:
    """Expense lines that also keep the raw amount text and the account code."""
    return expense_lines(lines, keep=("account_code", "amount_text"))


_Y, _Q = period_sql("archive")
_EXPENSE_TEXT_CTE = f"""x AS (
  SELECT {trim_sql('reg_ans')} AS entity_id, {_Y} AS year, {_Q} AS quarter, {trim_sql('account_code')} AS code,
         amount_text, {amount_sql('amount_text')} AS amount
  FROM ledger_lines WHERE {_Y} IS NOT NULL AND regexp_matches(description, 'EVENTO|SINISTRO', 'i'))"""

AMOUNT_PARSE_FAILURES_SQL = f"""WITH {_EXPENSE_TEXT_CTE}
SELECT year, quarter, count(*) AS expense_lines, count(*) FILTER (WHERE amount_text IS NULL) AS null_text,
       count(*) FILTER (WHERE amount_text IS NOT NULL AND amount IS NULL) AS unparsed,
       count(*) FILTER (WHERE amount = 0) AS zero FROM x GROUP BY year, quarter"""


def unmatched_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys that match no registry entry, with the money they carry."""
    return audits.unmatched_keys(load_expense_lines(spark, tables_dir), load_master(spark, tables_dir))


UNMATCHED_ENTITIES_SQL = f"""WITH {EXPENSE_LINES_CTE}, {MASTER_CTE},
k AS (SELECT entity_id, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
             count(DISTINCT (year, quarter)) AS quarters FROM expense_lines WHERE amount <> 0 GROUP BY entity_id)
SELECT entity_id, lines, total, quarters,
       coalesce(regexp_full_match(entity_id, '[0-9]{{1,6}}') AND lpad(entity_id, 6, '0') IN (SELECT entity_id FROM master), false) AS padded_match
FROM k WHERE entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM master)"""


def repair_operator_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator that each mistyped ledger key probably means; unclear cases are listed."""
    master = load_master(spark, tables_dir)
    return key_repair.repair_keys(audits.unmatched_keys(load_expense_lines(spark, tables_dir), master), master)


_PADDED = "CASE WHEN regexp_full_match({0}, '[0-9]{{1,6}}') THEN lpad({0}, 6, '0') ELSE {0} END"

REPAIR_OPERATOR_KEYS_SQL = f"""WITH broken AS (
  SELECT entity_id, lines, total, {_PADDED.format('entity_id')} AS b FROM ({UNMATCHED_ENTITIES_SQL}) WHERE entity_id <> ''),
good AS (SELECT entity_id AS c, {_PADDED.format('entity_id')} AS g FROM (WITH {MASTER_CTE} SELECT entity_id FROM master)),
pairs AS (SELECT entity_id, c, b = g AS same FROM broken, good WHERE damerau_levenshtein(b, g) <= 1),
found AS (SELECT entity_id, list(c ORDER BY c) AS candidates FROM pairs p
          WHERE same OR entity_id NOT IN (SELECT entity_id FROM pairs WHERE same) GROUP BY entity_id)
SELECT entity_id, coalesce(candidates, []) AS candidates, CASE WHEN len(candidates) = 1 THEN candidates[1] END AS repaired_id, lines, total
FROM broken LEFT JOIN found USING (entity_id)"""


def registry_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry keys on more than one line across both files."""
    return registry.duplicate_keys(*_registries(spark, tables_dir))


REGISTRY_DUPLICATE_KEYS_SQL = f"""WITH {REGISTRY_LINES_CTE}
SELECT entity_id, count(*) FILTER (WHERE file_rank = 1) AS active_rows, count(*) FILTER (WHERE file_rank = 2) AS cancelled_rows,
       count(DISTINCT (tax_id, legal_name, category, state)) AS distinct_records
FROM registry_lines WHERE entity_id IS NOT NULL AND entity_id <> '' GROUP BY entity_id HAVING count(*) >= 2"""


def registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators in both registries whose details disagree."""
    return registry.conflicts(*_registries(spark, tables_dir))


_CONFLICT_COLUMNS = ("tax_id", "legal_name", "category", "state")

REGISTRY_CONFLICTS_SQL = f"""WITH {REGISTRY_LINES_CTE},
firsts AS (SELECT * FROM registry_lines WHERE entity_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY entity_id, file_rank ORDER BY row_no) = 1),
pairs AS (SELECT a.entity_id, a.tax_id AS a_tax_id, c.tax_id AS c_tax_id, a.legal_name AS a_legal_name,
                 c.legal_name AS c_legal_name, a.category AS a_category, c.category AS c_category,
                 a.state AS a_state, c.state AS c_state
          FROM firsts a JOIN firsts c ON a.entity_id = c.entity_id AND a.file_rank = 1 AND c.file_rank = 2)
""" + "\nUNION ALL\n".join(
    f"SELECT entity_id, '{c}' AS column_name, a_{c} AS active_value, c_{c} AS cancelled_value FROM pairs "
    f"WHERE a_{c} IS DISTINCT FROM c_{c}"
    for c in _CONFLICT_COLUMNS
)


def duplicate_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines landed more than once, identical in every column."""
    return audits.duplicate_lines(_lines(spark, tables_dir))


DUPLICATE_LEDGER_LINES_SQL = (
    "SELECT archive, member, row_no, ref_date, reg_ans, account_code, description, opening_text, amount_text, "
    "landed_at, count(*) AS copies FROM ledger_lines GROUP BY ALL HAVING count(*) >= 2"
)


def republished_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters delivered by more than one archive."""
    return audits.republished_quarters(_lines(spark, tables_dir))


REPUBLISHED_QUARTERS_SQL = f"""WITH a AS (SELECT archive, {_Y} AS year, {_Q} AS quarter, count(*) AS lines
                FROM ledger_lines GROUP BY archive)
SELECT year, quarter, count(*) AS archives, list_sort(list(archive)) AS names, sum(lines) AS lines
FROM a WHERE year IS NOT NULL GROUP BY year, quarter HAVING count(*) >= 2"""


def account_hierarchy_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator-quarters whose summed lines include an account and its sub-account."""
    return audits.hierarchy_overlap(_expense_lines_with_text(_lines(spark, tables_dir)))


ACCOUNT_HIERARCHY_OVERLAP_SQL = f"""WITH {_EXPENSE_TEXT_CTE},
k AS (SELECT * FROM x WHERE amount <> 0),
p AS (SELECT DISTINCT a.entity_id, a.year, a.quarter, a.code FROM k a JOIN k b
      ON a.entity_id IS NOT DISTINCT FROM b.entity_id AND a.year = b.year AND a.quarter = b.quarter
      AND length(b.code) > length(a.code) AND starts_with(b.code, a.code)),
f AS (SELECT k.*, p.code IS NOT NULL AS parent FROM k LEFT JOIN p
      ON k.entity_id IS NOT DISTINCT FROM p.entity_id AND k.year = p.year AND k.quarter = p.quarter AND k.code = p.code)
SELECT entity_id, year, quarter, count(*) FILTER (WHERE parent) AS parent_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE parent), 0) AS DECIMAL(18,2)) AS parent_amount,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM f GROUP BY entity_id, year, quarter HAVING count(*) FILTER (WHERE parent) > 0"""


def detect_mojibake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions damaged by decoding UTF-8 as Latin-1, with the repaired text."""
    return audits.mojibake_descriptions(_lines(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str, max_delay_days: int = 180) -> DataFrame:
    """Per archive, lines that landed long after their quarter ended."""
    return audits.late_landings(_lines(spark, tables_dir), max_delay_days)


LATE_LANDINGS_SQL = f"""WITH a AS (SELECT archive, landed_at, {_Y} AS year, {_Q} AS quarter FROM ledger_lines),
e AS (SELECT *, make_timestamp(CASE WHEN quarter = 4 THEN year + 1 ELSE year END,
                               CASE WHEN quarter = 4 THEN 1 ELSE quarter * 3 + 1 END, 1, 0, 0, 0) AS qend
      FROM a WHERE year IS NOT NULL)
SELECT archive, year, quarter, count(*) AS lines,
       count(*) FILTER (WHERE epoch(landed_at) - epoch(qend) > 180 * 86400) AS late_lines,
       CAST(floor(max(epoch(landed_at) - epoch(qend)) / 86400) AS INTEGER) AS max_delay_days
FROM e GROUP BY archive, year, quarter"""


def namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal names that, folded, belong to more than one operator."""
    return audits.namesakes(load_master(spark, tables_dir))


def link_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators grouped by shared tax-id root or name, transitively."""
    return audits.entity_groups(load_master(spark, tables_dir))


def approx_heavy_hitter_entities(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Operator keys filing a disproportionate share of ledger lines."""
    return audits.heavy_hitters(_lines(spark, tables_dir), min_share)


def tag_archive_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and quarter of every archive name under the published and the lenient rule."""
    names = _lines(spark, tables_dir).select(F.col("archive").alias("name")).unionByName(
        tables.read_table(spark, tables_dir, tables.LEDGER_ARCHIVES).select("name")
    )
    return audits.archive_name_periods(names)


_LY, _LQ = period_sql("name", lenient=True)
_NY, _NQ = period_sql("name")

TAG_ARCHIVE_PERIODS_SQL = f"""WITH names AS (SELECT archive AS name FROM ledger_lines UNION SELECT name FROM ledger_archives)
SELECT name, {_NY} AS year, {_NQ} AS quarter, {_LY} AS lenient_year, {_LQ} AS lenient_quarter FROM names"""


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed paths classified as registry files, ledger archives or neither."""
    paths = tables.read_table(spark, tables_dir, tables.LEDGER_ARCHIVES).select("path").unionByName(
        tables.read_table(spark, tables_dir, tables.LANDED_FILES).select("path")
    )
    return audits.route_paths(paths)


ROUTE_FILES_SQL = """WITH p AS (SELECT path FROM ledger_archives UNION SELECT path FROM landed_files)
SELECT path, CASE WHEN contains(lower(regexp_extract(path, '([^/]*)$', 1)), 'cadop') THEN 'registry'
                  WHEN ends_with(lower(path), '.zip') THEN 'ledger' END AS role FROM p"""


def skip_landed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives whose name has not landed before."""
    return audits.not_yet_landed(
        tables.read_table(spark, tables_dir, tables.LEDGER_ARCHIVES),
        tables.read_table(spark, tables_dir, tables.LANDED_FILES),
    )


SKIP_LANDED_ARCHIVES_SQL = (
    "SELECT path, name FROM ledger_archives WHERE name NOT IN (SELECT name FROM landed_files WHERE name IS NOT NULL)"
)

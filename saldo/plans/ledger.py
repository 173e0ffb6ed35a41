"""Core jobs: expense lines, the operator master and the consolidated expense table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.keys import trim_all
from saldo.functions.periods import archive_period
from saldo.operators import accounts
from saldo.operators.expenses import CONSOLIDATED_COLUMNS, add_quality_flags, consolidate_lines, enrich, expense_lines
from saldo.operators.registry import build_master
from saldo.plans.sql import (
    EXPENSE_LINES_CTE, LENIENT_CONSOLIDATED_CTE, MASTER_CTE, amount_sql, period_sql, trim_sql, with_consolidated,
)
from saldo.session import materialize


def load_expense_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expense_lines(tables.read_table(spark, tables_dir, tables.LEDGER_LINES))


def load_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry master; Spark broadcasts it where its measured size allows."""
    active = tables.read_table(spark, tables_dir, tables.OPERATORS_ACTIVE)
    cancelled = tables.read_table(spark, tables_dir, tables.OPERATORS_CANCELLED)
    return build_master(active, cancelled)


def load_consolidated(spark: SparkSession, tables_dir: str, master: DataFrame | None = None) -> DataFrame:
    """The consolidated table; pass ``master`` when the job also uses it elsewhere."""
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    return consolidate_lines(lines, load_master(spark, tables_dir) if master is None else master)


def extract_expense_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims-expense lines with trimmed operator key, period and parsed amount."""
    return load_expense_lines(spark, tables_dir)


EXTRACT_EXPENSE_LINES_SQL = f"WITH {EXPENSE_LINES_CTE}\nSELECT * FROM expense_lines"


def build_operator_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registry record per operator, active file first, earlier line first."""
    return load_master(spark, tables_dir)


BUILD_OPERATOR_MASTER_SQL = f"WITH {MASTER_CTE}\nSELECT * FROM master"


def consolidate_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims expenses per operator and quarter, enriched and quality-flagged."""
    return load_consolidated(spark, tables_dir)


CONSOLIDATE_EXPENSES_SQL = with_consolidated("SELECT * FROM flagged")


def dated_archives(lines: DataFrame) -> DataFrame:
    """``(archive, landed_at, year, quarter)`` of every archive whose name tells a period by
    the lenient rule. An archive lands with its last line."""
    year, quarter = archive_period(F.col("archive"), lenient=True)
    landed = lines.groupBy("archive").agg(F.max("landed_at").alias("landed_at"))
    return landed.select("archive", "landed_at", year.alias("year"), quarter.alias("quarter")).where("year is not null")


def latest_archives(lines: DataFrame) -> DataFrame:
    """``(archive, year, quarter)``: of each quarter the archive that landed last, or the
    greatest name where several did."""
    return dated_archives(lines).groupBy("year", "quarter").agg(F.max_by("archive", F.struct("landed_at", "archive")).alias("archive"))


def newest_lines(lines: DataFrame) -> DataFrame:
    """Lines of the newest archive of each quarter with its period; repeated lines count once.

    There is one such archive a quarter, so their list fits every task. Repeated lines meet by
    operator and account, which deals the lines of a large archive to many tasks. Spark merges
    no tasks where their number is given; each holds its lines in memory.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = lines.join(F.broadcast(latest_archives(lines)), "archive")
    return kept.repartition(parts, "archive", "reg_ans", "account_code").distinct()


def latest_expense_lines(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Expense lines of the newest archive of each quarter; repeated lines count once."""
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    return expense_lines(newest_lines(lines), keep=keep, lenient=True)


def latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the newest archive of each quarter, with trimmed key and period; repeated
    lines count once."""
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    return newest_lines(lines).withColumn("entity_id", trim_all(F.col("reg_ans")))


def consolidate_leaf_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated table with all money counted once: newest archives, lowest account
    level, no repeated lines. The last columns tell what the accounts above would add."""
    sums = accounts.leaf_totals(latest_expense_lines(spark, tables_dir, "account_code"))
    flagged = add_quality_flags(enrich(sums, load_master(spark, tables_dir)))
    return flagged.select(*CONSOLIDATED_COLUMNS, "parent_lines", "parent_amount")


def quarterly_expense_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each operator spent within each quarter; reported balances are cumulative."""
    return accounts.movements(latest_expense_lines(spark, tables_dir, "account_code", "opening_text"))


def reconcile_account_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deepest accounts whose balance differs from the sum of their sub-accounts, in the
    newest archive of each quarter. Points auditors to the entry that breaks a filing."""
    return accounts.unbalanced_parents(materialize(accounts.account_balances(latest_lines(spark, tables_dir))))


_YEAR, _QUARTER = period_sql("archive", lenient=True)
_CODE = f"regexp_replace({trim_sql('account_code')}, '\\.0$', '')"

# Lines of the newest archive of each quarter; k is the key, '' where it is null.
POSTED_CTE = f"""landed AS (
  SELECT archive, {_YEAR} AS year, {_QUARTER} AS quarter, max(landed_at) AS latest FROM ledger_lines GROUP BY archive),
newest AS (SELECT archive, year, quarter FROM landed WHERE year IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY year, quarter ORDER BY latest DESC, archive DESC) = 1),
posted AS (SELECT coalesce('k' || {trim_sql('reg_ans')}, '') AS k, year, quarter, {_CODE} AS code, {amount_sql('amount_text')} AS amount
           FROM (SELECT DISTINCT * FROM ledger_lines) JOIN newest USING (archive))"""

RECONCILE_ACCOUNT_TREE_SQL = f"""WITH {POSTED_CTE},
b AS (SELECT k, year, quarter, code, sum(amount) AS balance FROM posted WHERE amount IS NOT NULL AND code <> '' GROUP BY ALL),
above AS (SELECT k, year, quarter, c.code, c.balance, p.code AS parent FROM b c JOIN b p USING (k, year, quarter)
          WHERE starts_with(c.code, p.code) AND c.code <> p.code),
nearest AS (SELECT * FROM above QUALIFY row_number() OVER (PARTITION BY k, year, quarter, code ORDER BY length(parent) DESC) = 1),
sums AS (SELECT k, year, quarter, parent AS code, count(*) AS children, sum(balance) AS below FROM nearest GROUP BY ALL),
failing AS (SELECT * FROM b JOIN sums USING (k, year, quarter, code) WHERE balance <> below)
SELECT nullif(k, '')[2:] AS entity_id, year, quarter, code AS account_code, balance, children, below AS children_balance,
       balance - below AS difference
FROM failing f WHERE NOT EXISTS (SELECT 1 FROM failing g WHERE g.k = f.k AND g.year = f.year AND g.quarter = f.quarter
                                 AND g.code <> f.code AND starts_with(g.code, f.code))"""


def consolidate_latest_republication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated table from the newest archive of each quarter only, so that money
    of a quarter published again is not added twice. ``archive`` names the one used."""
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    used = materialize(latest_archives(lines))
    kept = lines.join(used.select("archive"), "archive", "left_semi")
    return consolidate_lines(kept, load_master(spark, tables_dir), lenient=True).join(used, ["year", "quarter"]).select(
        *CONSOLIDATED_COLUMNS, "archive"
    )


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry line per operator in file order, active file first, marking changes of
    tax id, name and state from one line to the next."""
    files = [("active", tables.OPERATORS_ACTIVE), ("cancelled", tables.OPERATORS_CANCELLED)]
    columns = ("row_no", "tax_id", "legal_name", "state", "registered_on")
    parts = [
        tables.read_table(spark, tables_dir, table).select(trim_all(F.col("entity_id")).alias("entity_id"), F.lit(source).alias("source"), *columns)
        for source, table in files
    ]
    order = Window.partitionBy("entity_id").orderBy("source", *columns)
    position = F.row_number().over(order)

    def changed(column: str):
        return ((position > 1) & ~F.col(column).eqNullSafe(F.lag(column).over(order))).alias(f"{column}_changed")

    return parts[0].unionByName(parts[1]).where("entity_id != ''").select(
        "entity_id", position.alias("position"), "source", *columns, *map(changed, ("tax_id", "legal_name", "state"))
    )


def consolidate_expenses_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated table with periods read by the lenient archive-name rule.

    The published rule finds no quarter in names such as ``2011_1_trimestre.zip`` and
    dates ``20130416_1T2012.zip`` to 2013; the lenient rule requires the year to stand
    alone and allows a separator before the ``T``, recovering those quarters.
    """
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    return consolidate_lines(lines, load_master(spark, tables_dir), lenient=True)


CONSOLIDATE_EXPENSES_LENIENT_SQL = f"WITH {LENIENT_CONSOLIDATED_CTE}\nSELECT * FROM flagged"

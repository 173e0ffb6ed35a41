"""Analysis of expenses: pivot subtotals, ranges of quarters, claims ratios, restatements and
statistical screening of operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.amounts import parse_amount
from saldo.operators import accounts, restatements, screening, summaries
from saldo.operators.expenses import expense_lines, sum_lines_by_operator_quarter
from saldo.plans.ledger import POSTED_CTE, dated_archives, latest_archives, latest_lines
from saldo.plans.reports import load_served
from saldo.plans.sql import expense_lines_cte, with_consolidated
from saldo.session import materialize, run_dir


def expense_cube(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """All subtotals of expenses by state, operator category, year and quarter, for pivoting.

    ``stored`` names a folder that ``publish_market_statistics`` wrote; without one the
    totals come from the ledger.
    """
    return summaries.expense_cube(load_served(spark, tables_dir, stored))


EXPENSE_CUBE_SQL = with_consolidated("""
SELECT state, category, year, quarter, CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(amount) FILTER (conforming), 0) AS DECIMAL(38,2)) AS conforming_amount,
       count(DISTINCT entity_id) AS entities, count(*) AS operator_quarters
FROM flagged GROUP BY GROUPING SETS (
  (state, category, year, quarter), (state, category, year), (state, category), (state, year, quarter), (state, year), (state),
  (category, year, quarter), (category, year), (category), (year, quarter), (year), ())
HAVING count(*) > 0""")


def period_range_sketches(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Total, operators and median expense of every state and range of quarters.

    Stores one small summary per state and quarter in ``output_dir`` (a fresh folder by
    default) and answers all ranges from these; the ledger is read once.
    """
    out = output_dir or run_dir(spark, "period_summaries")
    summaries.period_summaries(load_served(spark, tables_dir, None)).write.mode("overwrite").parquet(out)
    return summaries.period_ranges(spark.read.parquet(out))


def claims_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its premium income each operator spent on claims, per quarter."""
    return accounts.claims_ratio(accounts.account_balances(latest_lines(spark, tables_dir)))


CLAIMS_RATIO_SQL = f"""WITH {POSTED_CTE},
b AS (SELECT k, year, quarter, code, left(code, 2) AS head, sum(amount) AS balance FROM posted
      WHERE amount IS NOT NULL AND left(code, 2) IN ('41', '31') GROUP BY ALL),
top AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM b p WHERE p.k = b.k AND p.year = b.year AND p.quarter = b.quarter
                                          AND p.code <> b.code AND starts_with(b.code, p.code))),
sums AS (SELECT nullif(k, '')[2:] AS entity_id, year, quarter, sum(balance) FILTER (head = '41') AS claims,
                sum(balance) FILTER (head = '31') AS premiums FROM top GROUP BY k, year, quarter)
SELECT *, CASE WHEN premiums > 0 THEN CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) * 100 END AS ratio_pct FROM sums"""


def track_expense_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure published for an operator's quarter and how long it stood, stored as a
    table. Rows without ``valid_to`` hold today's figures; those valid on a past day add up
    to the totals of that day."""
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    return materialize(restatements.expense_versions(expense_lines(lines, lenient=True), dated_archives(lines)))


TRACK_EXPENSE_RESTATEMENTS_SQL = f"""WITH {expense_lines_cte(lenient=True)}, {POSTED_CTE},
steps AS (SELECT archive, year, quarter, latest AS landed_at, row_number() OVER w AS step FROM landed WHERE year IS NOT NULL
          WINDOW w AS (PARTITION BY year, quarter ORDER BY latest, archive)),
sums AS (SELECT coalesce('k' || entity_id, '') AS k, archive, sum(amount) AS amount FROM expense_lines WHERE amount <> 0 GROUP BY ALL),
-- One row for every archive of every quarter that an operator ever reported in, null where the archive lacks it.
grid AS (SELECT o.k, s.*, m.amount FROM (SELECT DISTINCT k, year, quarter FROM sums JOIN steps USING (archive)) o
         JOIN steps s USING (year, quarter) LEFT JOIN sums m ON m.k = o.k AND m.archive = s.archive),
marked AS (SELECT *, lag(amount) OVER w AS stood, amount IS DISTINCT FROM lag(amount) OVER w AS turn
           FROM grid WINDOW w AS (PARTITION BY k, year, quarter ORDER BY step)),
turns AS (SELECT *, lead(landed_at) OVER (PARTITION BY k, year, quarter ORDER BY step) AS valid_to FROM marked WHERE turn)
SELECT nullif(k, '')[2:] AS entity_id, year, quarter, CAST(row_number() OVER (PARTITION BY k, year, quarter ORDER BY step) AS INTEGER) AS version,
       amount, amount - coalesce(stood, 0) AS change, archive, landed_at AS valid_from, valid_to
FROM turns WHERE amount IS NOT NULL"""


def first_digit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators whose reported amounts look made up: their first digits are too far from
    Benford's law to be chance, allowing for the number of operators tested."""
    lines = latest_lines(spark, tables_dir)
    return screening.flag_unlikely(screening.first_digits(lines.select("entity_id", parse_amount(F.col("amount_text")).alias("amount"))))


FIRST_DIGIT_AUDIT_SQL = f"""WITH {POSTED_CTE},
d AS (SELECT k[2:] AS entity_id, CAST(regexp_extract(CAST(amount AS VARCHAR), '[1-9]') AS INTEGER) AS digit
      FROM posted WHERE amount <> 0 AND k <> ''),
n AS (SELECT entity_id, count(*) AS amounts FROM d GROUP BY ALL HAVING count(*) >= 110),
c AS (SELECT entity_id, amounts, g.digit, (SELECT count(*) FROM d WHERE d.entity_id = n.entity_id AND d.digit = g.digit) AS found,
             amounts * log10(1 + 1.0 / g.digit) AS expected FROM n, range(1, 10) g(digit)),
t AS (SELECT entity_id, amounts, list(found ORDER BY digit) AS digits, sum((found - expected) ** 2 / expected) AS chi_square FROM c GROUP BY ALL),
p AS (SELECT *, exp(-chi_square / 2) * (1 + chi_square / 2 + chi_square ** 2 / 8 + chi_square ** 3 / 48) AS p FROM t),
r AS (SELECT *, p <= 0.01 * cume_dist() OVER (ORDER BY p) AS below FROM p)
SELECT entity_id, amounts, digits, chi_square, coalesce(p <= (SELECT max(p) FROM r WHERE below), false) AS flagged FROM r"""


def expense_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarters in which an operator's expenses moved to a lasting new level."""
    lines = tables.read_table(spark, tables_dir, tables.LEDGER_LINES)
    kept = lines.join(latest_archives(lines).select("archive"), "archive", "left_semi")
    return screening.expense_levels(sum_lines_by_operator_quarter(kept, lenient=True))

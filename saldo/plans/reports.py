"""Report jobs over the consolidated table: the operator-by-state report and its
roll-ups, market statistics, period breakdowns, trends and approximate summaries.

Summaries and rankings can answer from tables that ``publish_market_statistics`` stored:
``stored`` is their folder. Without one they are computed from the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import reports
from saldo.plans.ledger import load_consolidated
from saldo.plans.sql import with_consolidated
from saldo.session import materialize


def load_served(spark: SparkSession, tables_dir: str, stored: str | None) -> DataFrame:
    return load_consolidated(spark, tables_dir) if stored is None else spark.read.parquet(f"{stored}/consolidated")


def load_report(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    if stored is not None:
        return spark.read.parquet(f"{stored}/report")
    return reports.entity_state_report(load_consolidated(spark, tables_dir))


_REPORT_CTE = """, report AS (
  SELECT legal_name, state, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
         CAST(round(CAST(sum(amount) AS DECIMAL(38,10)) / count(*), 2) AS DECIMAL(15,2)) AS mean,
         CAST(coalesce(round(stddev_samp(CAST(amount AS DOUBLE)), 2), 0) AS DECIMAL(15,2)) AS stddev
  FROM flagged GROUP BY legal_name, state
)"""


def with_report(select: str) -> str:
    return with_consolidated(f"{_REPORT_CTE}\n{select}")


def entity_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legal name and state: total, mean and sample deviation of quarterly expenses."""
    return load_report(spark, tables_dir)


ENTITY_STATE_REPORT_SQL = with_report("SELECT * FROM report")


def expense_abc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few operators carry most of the market's expenses."""
    return reports.abc_curve(load_report(spark, tables_dir))


def report_summary(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Grand total and row count of the operator-by-state report."""
    return reports.report_summary(load_report(spark, tables_dir, stored))


REPORT_SUMMARY_SQL = with_report(
    "SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total, count(*) AS report_rows FROM report"
)


def totals_by_state(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Report totals rolled up to every state."""
    return reports.totals_by_state(load_report(spark, tables_dir, stored))


TOTALS_BY_STATE_SQL = with_report("SELECT state, CAST(sum(total) AS DECIMAL(18,2)) AS total FROM report GROUP BY state")


def top_report_entities(spark: SparkSession, tables_dir: str, k: int = 10, stored: str | None = None) -> DataFrame:
    """The k report rows with the largest totals."""
    return reports.top_report_entities(load_report(spark, tables_dir, stored), k)


TOP_REPORT_ENTITIES_SQL = with_report(
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, legal_name, state) AS INTEGER) AS rank, legal_name, state, total "
    "FROM report ORDER BY total DESC, legal_name, state LIMIT 10"
)


def most_volatile_entities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k name-and-state groups whose quarterly expenses vary most."""
    return reports.most_volatile_entities(load_report(spark, tables_dir), k)


MOST_VOLATILE_ENTITIES_SQL = with_report(
    "SELECT CAST(row_number() OVER (ORDER BY stddev DESC, total DESC, legal_name, state) AS INTEGER) AS rank, "
    "legal_name, state, mean, stddev FROM report ORDER BY stddev DESC, total DESC, legal_name, state LIMIT 10"
)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows and how many fail each quality check."""
    return reports.quality_summary(load_consolidated(spark, tables_dir))


QUALITY_SUMMARY_SQL = with_consolidated(
    "SELECT count(*) AS rows, count(*) FILTER (WHERE NOT conforming) AS non_conforming, "
    "count(*) FILTER (WHERE NOT tax_id_ok) AS bad_tax_id, count(*) FILTER (WHERE NOT name_ok) AS blank_name, "
    "count(*) FILTER (WHERE NOT amount_ok) AS bad_amount FROM flagged"
)


def market_summary(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Total expenses, mean per operator-quarter row and number of operators."""
    return reports.market_summary(load_served(spark, tables_dir, stored))


_MARKET = (
    "SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount, "
    "CAST(coalesce(round(CAST(sum(amount) AS DECIMAL(38,10)) / count(*), 2), 0) AS DECIMAL(18,2)) AS mean_amount, "
    "count(DISTINCT tax_id) AS companies FROM flagged"
)
MARKET_SUMMARY_SQL = with_consolidated(_MARKET)


def top_states(spark: SparkSession, tables_dir: str, k: int = 5, stored: str | None = None) -> DataFrame:
    """The k states with the largest consolidated expenses, placeholder included."""
    return reports.top_states(load_served(spark, tables_dir, stored), k)


_TOP_STATES = (
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, state) AS INTEGER) AS rank, state, total FROM "
    "(SELECT state, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM flagged GROUP BY state) "
    "ORDER BY total DESC, state LIMIT 5"
)
TOP_STATES_SQL = with_consolidated(_TOP_STATES)


def dashboard_statistics(spark: SparkSession, tables_dir: str, k: int = 5, stored: str | None = None) -> DataFrame:
    """Market totals and the top states in one row."""
    consolidated = load_served(spark, tables_dir, stored)
    return reports.dashboard_statistics(materialize(consolidated) if stored is None else consolidated, k)


DASHBOARD_STATISTICS_SQL = with_consolidated(
    f", m AS ({_MARKET}), t AS ({_TOP_STATES}) SELECT m.*, "
    "(SELECT coalesce(list({'state': state, 'total': total} ORDER BY rank), []) FROM t) AS top_states FROM m"
)


def category_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses per operator category and quarter."""
    return reports.category_period_totals(load_consolidated(spark, tables_dir))


CATEGORY_PERIOD_TOTALS_SQL = with_consolidated(
    "SELECT category, year, quarter, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS rows, "
    "count(DISTINCT entity_id) AS operators FROM flagged GROUP BY category, year, quarter"
)


def state_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses per state and quarter."""
    return reports.state_period_totals(load_consolidated(spark, tables_dir))


STATE_PERIOD_TOTALS_SQL = with_consolidated(
    "SELECT state, year, quarter, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS rows, "
    "count(DISTINCT entity_id) AS operators FROM flagged GROUP BY state, year, quarter"
)


def period_expense_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market expenses per quarter, split into conforming and flagged money."""
    return reports.period_expense_totals(load_consolidated(spark, tables_dir))


PERIOD_EXPENSE_TOTALS_SQL = with_consolidated(
    "SELECT year, quarter, CAST(sum(amount) AS DECIMAL(18,2)) AS total, "
    "CAST(coalesce(sum(amount) FILTER (WHERE conforming), 0) AS DECIMAL(18,2)) AS conforming_total, "
    "count(*) AS rows, count(*) FILTER (WHERE NOT conforming) AS flagged_rows FROM flagged GROUP BY year, quarter"
)


def top_entities_per_quarter(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k largest spenders of each quarter and their share of its total."""
    return reports.top_entities_per_quarter(materialize(load_consolidated(spark, tables_dir)), k)


TOP_ENTITIES_PER_QUARTER_SQL = with_consolidated(
    ", r AS (SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY amount DESC, entity_id ASC NULLS LAST) AS rk, "
    "sum(amount) OVER (PARTITION BY year, quarter) AS qt FROM flagged) "
    "SELECT year, quarter, CAST(rk AS INTEGER) AS rank, entity_id, legal_name, amount, "
    "CASE WHEN qt <> 0 THEN CAST(amount AS DOUBLE) / CAST(qt AS DOUBLE) END AS share FROM r WHERE rk <= 3"
)


def entity_period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported quarters per operator and the gaps between its first and last."""
    return reports.entity_period_coverage(load_consolidated(spark, tables_dir))


ENTITY_PERIOD_COVERAGE_SQL = with_consolidated(
    "SELECT entity_id, count(*) AS quarters, CAST(min(year*10+quarter) AS INTEGER) AS first_period, "
    "CAST(max(year*10+quarter) AS INTEGER) AS last_period, "
    "CAST(max(year*4+quarter-1) - min(year*4+quarter-1) + 1 AS INTEGER) AS span, "
    "CAST(max(year*4+quarter-1) - min(year*4+quarter-1) + 1 - count(*) AS INTEGER) AS missing "
    "FROM flagged WHERE entity_id IS NOT NULL GROUP BY entity_id"
)


def quarter_over_quarter_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of each operator from one quarter to the next calendar quarter."""
    return reports.quarter_over_quarter_growth(load_consolidated(spark, tables_dir))


QUARTER_OVER_QUARTER_GROWTH_SQL = with_consolidated(
    "SELECT c.entity_id, c.year, c.quarter, p.amount AS previous_amount, c.amount, "
    "CASE WHEN p.amount > 0 THEN CAST(round((c.amount - p.amount) * 100 / p.amount, 2) AS DECIMAL(18,2)) END AS growth_pct "
    "FROM flagged c JOIN flagged p ON c.entity_id = p.entity_id "
    "AND c.year*4+c.quarter-1 = p.year*4+p.quarter-1 + 1"
)


def forecast_next_quarter(spark: SparkSession, tables_dir: str, min_rows: int = 4) -> DataFrame:
    """Linear-trend projection of each operator's next quarter."""
    return reports.forecast_next_quarter(load_consolidated(spark, tables_dir), min_rows)


FORECAST_NEXT_QUARTER_SQL = with_consolidated(
    ", f AS (SELECT entity_id, count(*) AS rows, regr_slope(CAST(amount AS DOUBLE), CAST(year*4+quarter-1 AS DOUBLE)) AS slope, "
    "regr_intercept(CAST(amount AS DOUBLE), CAST(year*4+quarter-1 AS DOUBLE)) AS icpt, max(year*4+quarter-1) + 1 AS t_next, "
    "var_pop(CAST(year*4+quarter-1 AS DOUBLE)) AS v FROM flagged WHERE entity_id IS NOT NULL GROUP BY entity_id) "
    "SELECT entity_id, rows, CAST(t_next // 4 AS INTEGER) AS next_year, CAST(t_next % 4 + 1 AS INTEGER) AS next_quarter, "
    "slope, icpt + slope * t_next AS forecast FROM f WHERE rows >= 4 AND v > 0"
)


def format_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brazilian-currency display text for every consolidated amount."""
    return reports.with_currency_display(load_consolidated(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of operator-quarter amounts per quarter."""
    return reports.approx_amount_quantiles(load_consolidated(spark, tables_dir), accuracy)


def approx_distinct_entities_by_state(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct operators reporting expenses per state."""
    return reports.approx_distinct_entities_by_state(load_consolidated(spark, tables_dir), rsd)

"""Market statistics published once and answered from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.operators import reports as report_tables
from saldo.operators import warehouse as star
from saldo.plans import reports, warehouse
from saldo.plans.ledger import load_consolidated, load_master
from saldo.session import run_dir

ANSWER_COLUMNS = {
    "position": "int",
    "label": "string",
    "amount": "decimal(18,2)",
    "other_amount": "decimal(18,2)",
    "growth_pct": "decimal(18,2)",
    "number": "bigint",
}


def store_tables(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Writes what the statistics need: ``consolidated/``, ``facts/`` and ``report/``.

    The ledger is read for the first; the others are made from it.
    """
    master = load_master(spark, tables_dir)
    load_consolidated(spark, tables_dir, master).write.mode("overwrite").parquet(f"{out}/consolidated")
    consolidated = spark.read.parquet(f"{out}/consolidated")
    star.fact(consolidated, star.dimension(master)).write.mode("overwrite").parquet(f"{out}/facts")
    report_tables.entity_state_report(consolidated).write.mode("overwrite").parquet(f"{out}/report")


def answers(spark: SparkSession, stored: str) -> DataFrame:
    """Summaries, rankings and warehouse questions as rows of one table, from the tables
    that ``store_tables`` wrote to the folder ``stored``."""

    def rows(job, order: list | None = None, **columns: str) -> DataFrame:
        found = job(spark, stored, stored=stored)
        if order:
            columns["position"] = "position"
            found = found.withColumn("position", F.row_number().over(Window.orderBy(*order)))
        cells = [(F.expr(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in ANSWER_COLUMNS.items()]
        return found.select(F.lit(job.__name__).alias("answer"), *cells)

    parts = [
        rows(reports.market_summary, position="1", amount="total_amount", other_amount="mean_amount", number="companies"),
        rows(reports.report_summary, position="1", amount="total", number="report_rows"),
        rows(reports.totals_by_state, [F.desc("total"), "state"], label="state", amount="total"),
        rows(reports.top_states, position="rank", label="state", amount="total"),
        rows(reports.top_report_entities, position="rank", label="legal_name", amount="total"),
        rows(
            warehouse.top_growth, position="rank", label="legal_name", amount="last_amount", other_amount="first_amount", growth_pct="growth_pct"
        ),
        rows(warehouse.state_distribution, position="rank", label="state", amount="total", other_amount="mean_per_entity"),
        rows(
            warehouse.consistently_above_mean, [F.desc("periods_above"), F.asc_nulls_last("legal_name")], label="legal_name", number="periods_above"
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def publish_market_statistics(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The dashboard's figures, the report's rankings and the warehouse questions at once.

    Stores the tables behind them below ``output_dir`` and answers from these alone; the
    single jobs take the same folder as ``stored``.
    """
    out = output_dir or run_dir(spark, "market_statistics")
    store_tables(spark, tables_dir, out)
    return answers(spark, out)


def _answer_sql(name: str, sql: str, position: str, label: str = "NULL", amount: str = "NULL", other: str = "NULL", growth: str = "NULL", number: str = "NULL") -> str:
    return (
        f"SELECT '{name}' AS answer, CAST({position} AS INTEGER) AS position, {label} AS label, CAST({amount} AS DECIMAL(18,2)) AS amount, "
        f"CAST({other} AS DECIMAL(18,2)) AS other_amount, CAST({growth} AS DECIMAL(18,2)) AS growth_pct, CAST({number} AS BIGINT) AS number FROM ({sql})"
    )


PUBLISH_MARKET_STATISTICS_SQL = "\nUNION ALL\n".join(
    [
        _answer_sql("market_summary", reports.MARKET_SUMMARY_SQL, "1", amount="total_amount", other="mean_amount", number="companies"),
        _answer_sql("report_summary", reports.REPORT_SUMMARY_SQL, "1", amount="total", number="report_rows"),
        _answer_sql("totals_by_state", reports.TOTALS_BY_STATE_SQL, "row_number() OVER (ORDER BY total DESC, state)", "state", "total"),
        _answer_sql("top_states", reports.TOP_STATES_SQL, "rank", "state", "total"),
        _answer_sql("top_report_entities", reports.TOP_REPORT_ENTITIES_SQL, "rank", "legal_name", "total"),
        _answer_sql("top_growth", warehouse.TOP_GROWTH_SQL, "rank", "legal_name", "last_amount", "first_amount", "growth_pct"),
        _answer_sql("state_distribution", warehouse.STATE_DISTRIBUTION_SQL, "rank", "state", "total", "mean_per_entity"),
        _answer_sql(
            "consistently_above_mean", warehouse.CONSISTENTLY_ABOVE_MEAN_SQL,
            "row_number() OVER (ORDER BY periods_above DESC, legal_name ASC NULLS LAST)", "legal_name", number="periods_above",
        ),
    ]
)

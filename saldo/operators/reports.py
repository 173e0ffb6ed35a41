"""Reports over the consolidated table: the operator-by-state report, market
statistics, period breakdowns, trends and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.amounts import AMOUNT_TYPE, MEAN_TYPE
from saldo.functions.currency import format_brl
from saldo.functions.periods import period_key, quarter_index
from saldo.operators.joins import join_periods
from saldo.operators.ranking import top_k, top_k_per_group
from saldo.session import materialize

def report_order():
    return (F.col("total").desc(), F.col("legal_name").asc_nulls_last(), F.col("state").asc_nulls_last())


def entity_state_report(consolidated: DataFrame) -> DataFrame:
    """Per (legal_name, state): total, mean and sample standard deviation (0 for one
    row), both rounded half up to 2 places; largest total first."""
    grouped = consolidated.groupBy("legal_name", "state").agg(
        F.sum("amount").alias("sum"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(F.col("amount").cast("double")).alias("sd"),
    )
    return grouped.select(
        "legal_name",
        "state",
        F.col("sum").try_cast(AMOUNT_TYPE).alias("total"),
        F.round(F.col("sum") / F.col("n"), 2).try_cast(MEAN_TYPE).alias("mean"),
        F.coalesce(F.round(F.col("sd"), 2), F.lit(0.0)).try_cast(MEAN_TYPE).alias("stddev"),
    ).orderBy(*report_order())


def report_summary(report: DataFrame) -> DataFrame:
    return report.agg(
        F.coalesce(F.sum("total"), F.lit(0)).try_cast(AMOUNT_TYPE).alias("total"),
        F.count(F.lit(1)).alias("report_rows"),
    )


def totals_by_state(report: DataFrame) -> DataFrame:
    return report.groupBy("state").agg(F.sum("total").try_cast(AMOUNT_TYPE).alias("total"))


def top_report_entities(report: DataFrame, k: int = 10) -> DataFrame:
    return top_k(report, report_order(), k).select("rank", "legal_name", "state", "total")


def most_volatile_entities(report: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("stddev").desc(), *report_order()]
    return top_k(report, order, k).select("rank", "legal_name", "state", "mean", "stddev")


def quality_summary(consolidated: DataFrame) -> DataFrame:
    return consolidated.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("conforming")).alias("non_conforming"),
        F.count_if(~F.col("tax_id_ok")).alias("bad_tax_id"),
        F.count_if(~F.col("name_ok")).alias("blank_name"),
        F.count_if(~F.col("amount_ok")).alias("bad_amount"),
    )


def market_summary(consolidated: DataFrame) -> DataFrame:
    """Total, mean per operator-quarter row and distinct tax ids; zeros when empty."""
    agg = consolidated.agg(
        F.sum("amount").alias("sum"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("tax_id").alias("companies"),
    )
    return agg.select(
        F.coalesce(F.col("sum"), F.lit(0)).try_cast(AMOUNT_TYPE).alias("total_amount"),
        F.coalesce(F.round(F.col("sum") / F.col("n"), 2), F.lit(0)).try_cast(AMOUNT_TYPE).alias("mean_amount"),
        F.col("companies"),
    )


def state_totals(consolidated: DataFrame) -> DataFrame:
    return consolidated.groupBy("state").agg(F.sum("amount").try_cast(AMOUNT_TYPE).alias("total"))


def top_states(consolidated: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total").desc(), F.col("state").asc_nulls_last()]
    return top_k(state_totals(consolidated), order, k).select("rank", "state", "total")


def dashboard_statistics(consolidated: DataFrame, k: int = 5) -> DataFrame:
    """Market summary plus the top states as an ordered array, in one row."""
    ranked = top_states(consolidated, k)
    top_array = ranked.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "state", "total"))),
            lambda s: F.struct(s["state"].alias("state"), s["total"].alias("total")),
        ).alias("top_states")
    )
    return market_summary(consolidated).withColumn("top_states", top_array.select("top_states").scalar())


def category_period_totals(consolidated: DataFrame) -> DataFrame:
    return _group_totals(consolidated, "category")


def state_period_totals(consolidated: DataFrame) -> DataFrame:
    return _group_totals(consolidated, "state")


def _group_totals(consolidated: DataFrame, by: str) -> DataFrame:
    return consolidated.groupBy(by, "year", "quarter").agg(
        F.sum("amount").try_cast(AMOUNT_TYPE).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity_id").alias("operators"),
    )


def period_expense_totals(consolidated: DataFrame) -> DataFrame:
    return consolidated.groupBy("year", "quarter").agg(
        F.sum("amount").try_cast(AMOUNT_TYPE).alias("total"),
        F.coalesce(F.sum(F.when(F.col("conforming"), F.col("amount"))), F.lit(0)).try_cast(AMOUNT_TYPE).alias(
            "conforming_total"
        ),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("conforming")).alias("flagged_rows"),
    )


def top_entities_per_quarter(consolidated: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest rows of each quarter with their share of the quarter total."""
    order = [F.col("amount").desc(), F.col("entity_id").asc_nulls_last()]
    top = top_k_per_group(consolidated, ["year", "quarter"], order, k)
    totals = consolidated.groupBy("year", "quarter").agg(F.sum("amount").alias("quarter_total"))
    joined = join_periods(top, totals)
    share = F.when(
        F.col("quarter_total") != 0, F.col("amount").cast("double") / F.col("quarter_total").cast("double")
    )
    return joined.select("year", "quarter", "rank", "entity_id", "legal_name", "amount", share.alias("share"))


def entity_period_coverage(consolidated: DataFrame) -> DataFrame:
    """Per operator: reported quarters, first and last period, calendar span, gaps."""
    pk = period_key(F.col("year"), F.col("quarter"))
    qi = quarter_index(F.col("year"), F.col("quarter"))
    agg = consolidated.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.min(pk).cast("int").alias("first_period"),
        F.max(pk).cast("int").alias("last_period"),
        (F.max(qi) - F.min(qi) + 1).cast("int").alias("span"),
    )
    return agg.withColumn("missing", (F.col("span") - F.col("quarters")).cast("int"))


def quarter_over_quarter_growth(consolidated: DataFrame) -> DataFrame:
    """Change from the directly preceding calendar quarter of the same operator.

    An operator has at most one row per quarter, so each window partition holds at
    most one row per reported quarter however many lines the operator filed.
    """
    qi = quarter_index(F.col("year"), F.col("quarter"))
    w = Window.partitionBy("entity_id").orderBy("qi")
    withprev = (
        consolidated.where(F.col("entity_id").isNotNull())
        .select("entity_id", "year", "quarter", "amount", qi.alias("qi"))
        .withColumns({"prev_qi": F.lag("qi").over(w), "previous_amount": F.lag("amount").over(w)})
        .where(F.col("prev_qi") == F.col("qi") - 1)
    )
    growth = F.when(
        F.col("previous_amount") > 0,
        F.round((F.col("amount") - F.col("previous_amount")) * 100 / F.col("previous_amount"), 2),
    ).try_cast(AMOUNT_TYPE)
    return withprev.select("entity_id", "year", "quarter", "previous_amount", "amount", growth.alias("growth_pct"))


def forecast_next_quarter(consolidated: DataFrame, min_rows: int = 4) -> DataFrame:
    """Least-squares line through each operator's quarterly amounts, evaluated at the
    quarter after its last report. Uses Spark's numerically stable moment aggregates."""
    t = quarter_index(F.col("year"), F.col("quarter")).cast("double")
    y = F.col("amount").cast("double")
    fit = (
        consolidated.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(t).alias("t_mean"),
            F.avg(y).alias("y_mean"),
            F.covar_pop(t, y).alias("cov"),
            F.var_pop(t).alias("var"),
            F.max(t).cast("long").alias("t_last"),
        )
        .where((F.col("rows") >= min_rows) & (F.col("var") > 0))
    )
    slope = F.col("cov") / F.col("var")
    t_next = F.col("t_last") + 1
    return fit.select(
        "entity_id",
        "rows",
        (t_next.cast("long") / 4).cast("long").cast("int").alias("next_year"),
        ((t_next % 4) + 1).cast("int").alias("next_quarter"),
        slope.alias("slope"),
        (F.col("y_mean") + slope * (t_next.cast("double") - F.col("t_mean"))).alias("forecast"),
    )


def with_currency_display(consolidated: DataFrame) -> DataFrame:
    return consolidated.select(
        "entity_id", "year", "quarter", "amount", format_brl(F.col("amount")).alias("amount_display")
    )


def approx_amount_quantiles(consolidated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of operator-quarter amounts per quarter from
    mergeable quantile summaries (rank error at most 1/accuracy)."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = consolidated.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "year", "quarter", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_entities_by_state(consolidated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct operators per state; duplicates never change it."""
    return consolidated.groupBy("state").agg(
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("distinct_entities")
    )


def abc_curve(report: DataFrame) -> DataFrame:
    """Running totals of the report from its largest row down, and the class of each row:
    A up to 80% of all expenses, B up to 95%, then C.

    The sorted report is stored with the number of each sorted part. Running totals are
    taken inside the parts, and the sums of earlier parts are added.
    """
    stored = materialize(report.select("legal_name", "state", "total").orderBy(*report_order()).withColumn("part", F.spark_partition_id()))
    every = Window.orderBy("part")
    earlier = every.rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("total").alias("sum"), F.count(F.lit(1)).alias("n")).select(
        "part",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("sum").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("decimal(20,2)").alias("all"),
    )
    within = Window.partitionBy("part").orderBy(*report_order())
    running = F.sum("total").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = stored.select("*", running.alias("running"), F.row_number().over(within).alias("place")).join(parts, "part")
    rows = rows.withColumn("cumulative", (F.col("running") + F.col("sum_before")).cast("decimal(20,2)"))
    before, total = F.col("cumulative") - F.col("total"), F.col("all")
    rank = F.when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B").otherwise("C")
    share = F.round((F.col("cumulative") * 100).cast("decimal(22,2)") / total, 2).try_cast(AMOUNT_TYPE)
    return rows.select(
        (F.col("place") + F.col("n_before")).cast("int").alias("position"), "legal_name", "state", "total",
        F.col("cumulative").try_cast(AMOUNT_TYPE).alias("cumulative_total"),
        F.when(total > 0, share).alias("share_pct"),
        F.when(total > 0, rank).alias("abc_class"),
    )

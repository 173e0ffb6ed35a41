"""Data-quality audits of the raw inputs: tax ids, amount texts, keys, duplicates,
republications, account hierarchy, text encoding, landing delays and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from saldo.functions.amounts import AMOUNT_TYPE, parse_amount
from saldo.functions.keys import trim_all
from saldo.functions.periods import archive_period
from saldo.functions.tax_ids import tax_id_digits, tax_id_problem, tax_id_root
from saldo.functions.text import has_mojibake, name_key, repair_mojibake
from saldo.operators.graph import connected_components
from saldo.operators.registry import SOURCES
from saldo.session import materialize


def audit_tax_ids(active: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Every registry line with its tax id digits and the reason it is invalid."""
    parts = [
        df.select(F.lit(source).alias("source"), "row_no", "entity_id", "tax_id")
        for (source, _), df in zip(SOURCES, (active, cancelled))
    ]
    lines = parts[0].unionByName(parts[1])
    problem = tax_id_problem("tax_id")
    return lines.select(
        "source", "row_no", "entity_id", "tax_id",
        F.when(F.col("tax_id").isNotNull(), tax_id_digits(F.col("tax_id"))).alias("digits"),
        problem.alias("problem"),
        problem.isNull().alias("tax_id_ok"),
    )


def amount_text_review(lines: DataFrame) -> DataFrame:
    """Each distinct amount text (null included), how many lines carry it and its parse."""
    counted = lines.groupBy("amount_text").agg(F.count(F.lit(1)).alias("lines"))
    return counted.withColumn("amount", parse_amount(F.col("amount_text")))


def amount_failures(expenses: DataFrame) -> DataFrame:
    """Per quarter: expense lines, and those with missing, unparsable or zero amounts.
    ``expenses`` must carry ``amount_text`` next to ``amount``."""
    return expenses.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("expense_lines"),
        F.count_if(F.col("amount_text").isNull()).alias("null_text"),
        F.count_if(F.col("amount_text").isNotNull() & F.col("amount").isNull()).alias("unparsed"),
        F.count_if(F.col("amount") == 0).alias("zero"),
    )


def unmatched_keys(expenses: DataFrame, master: DataFrame) -> DataFrame:
    """Ledger keys (null as one row) matching no master key, with lines, money and
    quarters, and whether zero-padding the key to six digits would match.

    Lines are summed per key first (partial aggregation), so the joins see one row per key.
    """
    kept = F.col("amount") != 0
    per_key = (
        expenses.groupBy("entity_id")
        .agg(
            F.count_if(kept).alias("lines"),
            F.sum("amount").try_cast(AMOUNT_TYPE).alias("total"),
            F.count_distinct(F.when(kept, F.struct("year", "quarter"))).alias("quarters"),
        )
        .where(F.col("lines") > 0)
    )
    keys = master.select("entity_id")
    unmatched = per_key.join(keys, "entity_id", "left_anti")
    padded = F.when(F.col("entity_id").rlike(r"^[0-9]{1,6}$"), F.lpad("entity_id", 6, "0"))
    matched_padded = keys.select(F.col("entity_id").alias("padded"), F.lit(True).alias("hit"))
    return (
        unmatched.withColumn("padded", padded).join(matched_padded, "padded", "left")
        .select("entity_id", "lines", "total", "quarters", F.coalesce("hit", F.lit(False)).alias("padded_match"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines occurring two or more times, equal in every column."""
    cols = lines.columns
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def republished_quarters(lines: DataFrame) -> DataFrame:
    """Quarters fed by two or more archive names, with the names and their lines."""
    year, quarter = archive_period(F.col("archive"))
    per_archive = (
        lines.groupBy("archive")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("archive", "lines", year.alias("year"), quarter.alias("quarter"))
        .where(F.col("year").isNotNull())
    )
    return (
        per_archive.groupBy("year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("archives"),
            F.array_sort(F.collect_list("archive")).alias("names"),
            F.sum("lines").alias("lines"),
        )
        .where(F.col("archives") >= 2)
    )


def hierarchy_overlap(expenses: DataFrame) -> DataFrame:
    """Operator-quarters whose kept lines include an account and one of its sub-accounts.

    Lines are first summed per (operator, quarter, account code), counting only lines
    with a non-zero amount (null and zero amounts add nothing to the sums), so a hot
    operator is pre-aggregated. Codes that start with another code follow it in text
    order, so a code is a parent exactly when the next one starts with it.
    """
    group = ["entity_id", "year", "quarter"]
    per_code = (
        expenses.withColumn("code", trim_all(F.col("account_code")))
        .groupBy(*group, "code")
        .agg(F.count_if(F.col("amount") != 0).alias("n"), F.sum("amount").alias("amt"))
        .where(F.col("n") > 0)
    )
    following = F.lead("code").over(Window.partitionBy(*group).orderBy("code"))
    flagged = per_code.withColumn("is_parent", F.coalesce(following.startswith(F.col("code")), F.lit(False)))
    return (
        flagged.groupBy(*group)
        .agg(
            F.sum(F.when(F.col("is_parent"), F.col("n")).otherwise(0)).alias("parent_lines"),
            F.coalesce(F.sum(F.when(F.col("is_parent"), F.col("amt"))), F.lit(0)).try_cast(AMOUNT_TYPE).alias("parent_amount"),
            F.sum("amt").try_cast(AMOUNT_TYPE).alias("total"),
        )
        .where(F.col("parent_lines") > 0)
    )


def mojibake_descriptions(lines: DataFrame) -> DataFrame:
    """Distinct descriptions showing UTF-8-read-as-Latin-1 damage, with a repair."""
    return (
        lines.where(has_mojibake(F.col("description")))
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("repaired", repair_mojibake(F.col("description")))
    )


MICROS_PER_DAY = 86_400_000_000


def late_landings(lines: DataFrame, max_delay_days: int = 180) -> DataFrame:
    """Per archive with a period: lines, lines landed more than ``max_delay_days``
    after the quarter ended, and the largest delay in whole days (rounded down)."""
    year, quarter = archive_period(F.col("archive"))
    per_archive_period = lines.select("archive", "landed_at", year.alias("year"), quarter.alias("quarter")).where(
        F.col("year").isNotNull()
    )
    next_year = F.when(F.col("quarter") == 4, F.col("year") + 1).otherwise(F.col("year"))
    next_month = F.when(F.col("quarter") == 4, F.lit(1)).otherwise(F.col("quarter") * 3 + 1)
    ntz = isinstance(lines.schema["landed_at"].dataType, TimestampNTZType)
    make = F.make_timestamp_ntz if ntz else F.make_timestamp
    quarter_end = make(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    # Microseconds between two timestamps of the same kind; no time zone enters for
    # zone-less timestamps, so daylight-saving changes cannot shift the delay.
    delay = F.timestamp_diff("MICROSECOND", F.col("quarter_end"), F.col("landed_at"))
    return (
        per_archive_period.withColumn("quarter_end", quarter_end)
        .withColumn("delay", delay)
        .groupBy("archive", "year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") > max_delay_days * MICROS_PER_DAY).alias("late_lines"),
            F.floor(F.max("delay") / MICROS_PER_DAY).cast("int").alias("max_delay_days"),
        )
    )


def namesakes(master: DataFrame) -> DataFrame:
    """Name keys (accent, case and spacing folded) shared by two or more operators."""
    keyed = master.where(F.col("legal_name").isNotNull()).withColumn("name_key", name_key(F.col("legal_name")))
    return (
        keyed.where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count_distinct("entity_id").alias("entities"), F.count_distinct("legal_name").alias("variants"))
        .where(F.col("entities") >= 2)
    )


def entity_groups(master: DataFrame) -> DataFrame:
    """Operators linked by a shared tax-id root or name key, transitively."""
    hubs = master.select(
        F.col("entity_id").alias("node"),
        F.array_compact(
            F.array(
                F.concat(F.lit("root:"), tax_id_root(F.col("tax_id"))),
                F.concat(F.lit("name:"), name_key(F.col("legal_name"))),
            )
        ).alias("hubs"),
    )
    memberships = hubs.select("node", F.explode("hubs").alias("hub"))
    components = connected_components(hubs.select("node"), memberships)
    return components.select(
        F.col("node").alias("entity_id"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Operator keys filing at least ``min_share`` of all keyed ledger lines.

    Counts are exact: a partial aggregate per task keeps one counter per distinct key
    (operators number in the thousands), so memory is bounded by the key count, not
    by the line count, and the result meets any approximation bound.
    """
    keyed = lines.select(trim_all(F.col("reg_ans")).alias("entity_id")).where(F.col("entity_id").isNotNull())
    # One scan: the per-key counts are stored and the total is summed from them.
    counts = materialize(keyed.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.select(F.sum("n")).scalar()
    return counts.select(
        "entity_id",
        F.col("n").cast("double").alias("lines_estimate"),
        (F.col("n") / total).alias("share"),
    ).where(F.col("share") >= min_share)


def archive_name_periods(names: DataFrame) -> DataFrame:
    """Default and lenient periods of each distinct archive name."""
    year, quarter = archive_period(F.col("name"))
    lenient_year, lenient_quarter = archive_period(F.col("name"), lenient=True)
    return names.select("name").distinct().select(
        "name", year.alias("year"), quarter.alias("quarter"),
        lenient_year.alias("lenient_year"), lenient_quarter.alias("lenient_quarter"),
    )


def route_paths(paths: DataFrame) -> DataFrame:
    """Registry when the base name contains ``cadop``; ledger when the path ends in ``.zip``."""
    base = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    role = (
        F.when(F.lower(base).contains("cadop"), F.lit("registry"))
        .when(F.lower(F.col("path")).endswith(".zip"), F.lit("ledger"))
    )
    return paths.select("path").distinct().withColumn("role", role)


def not_yet_landed(archives: DataFrame, landed: DataFrame) -> DataFrame:
    """Archives whose file name has not landed before (names compare exactly)."""
    return archives.select("path", "name").join(landed.select("name"), "name", "left_anti").select(
        "path", "name"
    )

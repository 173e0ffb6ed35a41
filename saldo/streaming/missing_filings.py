"""Watches arriving ledger lines for operators that stop filing.

Each operator has a small state: the quarters it filed lately and when. Its timer is set to
the next deadline, and when the event time passes it without a filing, one report is made.
State and reports are committed together, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from saldo import tables
from saldo.functions.keys import trim_all
from saldo.functions.periods import archive_period, quarter_index
from saldo.operators.key_repair import padded
from saldo.session import run_dir
from saldo.streaming.sources import stream_table

DEADLINE_DAYS = 180
REPORTS = "entity_id string, year int, quarter int, deadline timestamp"


def deadline(quarter: Column) -> Column:
    """When filings for a quarter, given by its consecutive number, are due."""
    following = F.make_date(F.floor((quarter + 1) / 4).cast("int"), (3 * ((quarter + 1) % 4) + 1).cast("int"), F.lit(1))
    return F.date_add(following, DEADLINE_DAYS).cast("timestamp")


def filings(lines: DataFrame) -> DataFrame:
    """``(entity_id, landed_at, quarter, landed, due)`` of every line that names a quarter and
    an operator. ``due`` is the deadline of the quarter that follows; times also come as
    microseconds.
    """
    year, quarter = archive_period(F.col("archive"), lenient=True)
    rows = lines.select(
        padded(trim_all(F.col("reg_ans"))).alias("entity_id"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        quarter_index(year, quarter).alias("quarter"),
    )
    rows = rows.where("entity_id != '' and quarter is not null")
    return rows.select("*", F.unix_micros("landed_at").alias("landed"), F.unix_micros(deadline(F.col("quarter") + 1)).alias("due"))


def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps an operator's filings until they can no longer matter, and reports its gaps."""
    filed = {q: (landed, due) for q, landed, due in zip(*state.get, strict=True)} if state.exists else {}
    now, missed = state.getCurrentWatermarkMs(), []
    if state.hasTimedOut:
        for quarter, (landed, due) in sorted(filed.items()):
            if due <= now * 1000:
                if quarter + 1 not in filed or filed[quarter + 1][0] > due:
                    missed.append((key[0], quarter + 1, due))
        filed = {q: times for q, times in filed.items() if times[1] > now * 1000}
    else:
        for frame in frames:
            for quarter, landed, due in frame.groupby("quarter", as_index=False).agg({"landed": "min", "due": "first"}).itertuples(index=False):
                if landed <= due:  # else it is late for this quarter's deadline and for the next one's
                    filed[quarter] = (min(landed, filed.get(quarter, (landed,))[0]), due)
    if filed:
        state.update(tuple(map(list, zip(*((q, *times) for q, times in sorted(filed.items())), strict=True))))
        state.setTimeoutTimestamp(max(now + 1, min(due for _, due in filed.values()) // 1000 - 1))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(missed, columns=["entity_id", "quarter", "due"]).astype({"entity_id": "str", "quarter": "int32", "due": "int64"})


def streaming_missing_filings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "0 seconds",
) -> DataFrame:
    """One row per operator and quarter it missed after filing for the quarter before.

    A filing counts for a deadline if it landed by then. Lines may arrive in any order
    within a micro-batch, and up to ``lateness`` behind the newest one across batches.
    Deadlines later than the newest line (less ``lateness``) are still open.
    """
    out = output_dir or run_dir(spark, "missing_filings")
    lines = stream_table(spark, source_path or tables.table_path(tables_dir, tables.LEDGER_LINES), max_files_per_trigger)
    reports = (
        filings(lines)
        .withWatermark("landed_at", lateness)
        .groupBy("entity_id")
        .applyInPandasWithState(
            watch,
            "entity_id string, quarter int, due long",
            "quarters array<int>, landed array<long>, due array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    dated = reports.select(
        "entity_id", F.floor(F.col("quarter") / 4).cast("int").alias("year"), (F.col("quarter") % 4 + 1).cast("int").alias("quarter"),
        F.timestamp_micros("due").alias("deadline"),
    )
    writer = dated.writeStream.format("parquet").option("path", f"{out}/reports").option("checkpointLocation", f"{out}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(REPORTS).parquet(f"{out}/reports")

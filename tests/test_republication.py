"""Newest archive per quarter and the registry's history, on hand-made rows."""

import datetime
import io
import zipfile

from pyspark.sql import functions as F

from saldo.plans.ledger import consolidate_latest_republication, latest_expense_lines, latest_lines, registry_history


def write_tables(spark, folder):
    day = datetime.datetime
    lines = [
        ("1T2020.zip", 1, "7", "EVENTO", "10,00", day(2020, 5, 1)),
        ("1T2020.zip", 2, "8", "SINISTRO", "5,00", day(2020, 5, 1)),
        ("2020_1_trim.zip", 1, "7", "EVENTO", "12,00", day(2021, 5, 1)),
        ("2T2020.zip", 1, "7", "EVENTO", "3,00", day(2020, 8, 1)),
        ("notes.zip", 1, "7", "EVENTO", "99,00", day(2022, 8, 1)),
    ]
    spark.createDataFrame(lines, "archive string, row_no long, reg_ans string, description string, amount_text string, landed_at timestamp").write.parquet(
        f"{folder}/ledger_lines.parquet"
    )
    schema = "row_no long, entity_id string, tax_id string, legal_name string, category string, state string, registered_on string"
    active = [(1, " 7", "1", "A", "c", "SP", None), (2, "7", "1", "B", "c", None, None), (3, " ", "1", "A", "c", "SP", None)]
    spark.createDataFrame(active, schema).write.parquet(f"{folder}/operators_active.parquet")
    spark.createDataFrame([(1, "7", None, "B", "c", None, None)], schema).write.parquet(f"{folder}/operators_cancelled.parquet")


def test_newest_archive_and_history(spark, tmp_path):
    write_tables(spark, tmp_path)
    rows = consolidate_latest_republication(spark, str(tmp_path)).collect()
    assert sorted((r.quarter, r.entity_id, float(r.amount), r.archive) for r in rows) == [(1, "7", 12.0, "2020_1_trim.zip"), (2, "7", 3.0, "2T2020.zip")]
    history = sorted(registry_history(spark, str(tmp_path)).collect(), key=lambda r: r.position)
    assert [(r.source, r.row_no, r.tax_id_changed, r.legal_name_changed, r.state_changed) for r in history] == [
        ("active", 1, False, False, False), ("active", 2, False, True, True), ("cancelled", 1, True, False, False),
    ]


def test_many_tasks_share_the_lines_of_one_archive(spark, tmp_path):
    """Repeated lines still count once, also without an operator or account."""
    rows = spark.range(400).select(
        F.lit("1T2020.zip").alias("archive"), F.lit("a.csv").alias("member"), F.col("id").alias("row_no"), F.lit(None).cast("string").alias("ref_date"),
        F.when(F.col("id") > 9, F.col("id").cast("string")).alias("reg_ans"), F.when(F.col("id") > 4, F.lit("41")).alias("account_code"),
        F.lit("EVENTO").alias("description"), F.lit(None).cast("string").alias("opening_text"), F.lit("1,00").alias("amount_text"),
        F.lit(datetime.datetime(2020, 5, 1)).alias("landed_at"),
    )
    rows.union(rows).write.parquet(f"{tmp_path}/ledger_lines.parquet")
    for lines in (latest_lines(spark, str(tmp_path)), latest_expense_lines(spark, str(tmp_path))):
        tasks = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 400 and max(tasks) < 200

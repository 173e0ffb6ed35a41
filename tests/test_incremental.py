"""Partition-level reruns and the dimension upsert."""

from pyspark.sql import functions as F

from saldo.operators.registry import build_master
from saldo.plans import incremental, ledger
from saldo import tables


def test_merge_rewrites_only_changed_quarters(spark, sf01_dir, tmp_path):
    table = str(tmp_path / "t")
    merged = incremental.merge_consolidated_periods(spark, sf01_dir, table_dir=table)
    batch = ledger.consolidate_expenses(spark, sf01_dir)
    final = merged.drop("rewritten")
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    lines = tables.read_table(spark, sf01_dir, tables.LEDGER_LINES)
    touched = {tuple(r) for r in incremental.changed_periods(lines, incremental.DEFAULT_CUTOFF).collect()}
    marked = {(r["year"], r["quarter"]) for r in merged.where("rewritten").select("year", "quarter").distinct().collect()}
    assert marked == touched and 0 < len(marked) < merged.select("year", "quarter").distinct().count()


def test_dimension_upsert_actions_and_idempotence(spark, sf01_dir, tmp_path):
    store = str(tmp_path / "dim")
    result = incremental.upsert_operator_dim(spark, sf01_dir, store_dir=store)
    active = tables.read_table(spark, sf01_dir, tables.OPERATORS_ACTIVE)
    cancelled = tables.read_table(spark, sf01_dir, tables.OPERATORS_CANCELLED)
    both = build_master(active, cancelled).select(*incremental.DIM_COLUMNS)
    only_cancelled = {r["entity_id"] for r in build_master(active.limit(0), cancelled).collect()}
    values = result.select(*incremental.DIM_COLUMNS)
    assert values.exceptAll(both).count() == 0 and both.exceptAll(values).count() == 0
    actions = {r["entity_id"]: r["action"] for r in result.collect()}
    assert {k for k, a in actions.items() if a != "inserted"} == only_cancelled
    again = incremental.merge_dimension(values, both)
    assert again.where(F.col("action") != "unchanged").count() == 0
    assert again.select(*incremental.DIM_COLUMNS).exceptAll(values).count() == 0


def test_snapshots_merge_into_the_stored_dimension(spark, tmp_path):
    def merge(*rows):
        snapshot = spark.createDataFrame(rows, "entity_id string, tax_id string, legal_name string, category string, state string")
        return sorted((r.entity_id, r.legal_name, r.action) for r in incremental.merge_snapshot(str(tmp_path / "dim"), snapshot).collect())

    a, b, c = ("1", None, "A", "x", "SP"), ("2", "9", "B", "x", "RJ"), ("2", "9", "C", "x", "RJ")
    assert merge(a) == [("1", "A", "inserted")]
    assert merge(b) == [("1", "A", "unchanged"), ("2", "B", "inserted")]
    assert merge(c) == [("1", "A", "unchanged"), ("2", "C", "updated")]
    assert merge(c) == [("1", "A", "unchanged"), ("2", "C", "unchanged")]

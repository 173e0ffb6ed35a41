"""Streaming jobs restarted between arrivals must end where the batch jobs end."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from saldo.operators.expenses import CONSOLIDATED_SCHEMA
from saldo.plans import ledger
from saldo.stores import read_batches
from saldo.streaming import jobs


def split_table(source, folder, parts):
    """Writes ``source`` as ``parts`` Parquet files in ``folder``; returns their paths."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def arrive_in_two_waves(tmp_path, source, parts):
    staged = split_table(source, str(tmp_path / "staged"), parts)
    landing = tmp_path / "arrivals"
    landing.mkdir()
    first, rest = staged[: parts // 2], staged[parts // 2:]
    for p in first:
        shutil.copy(p, landing)
    return str(landing), rest


@pytest.fixture()
def small(small_dir):
    return small_dir


def test_quarter_totals_survive_restart(spark, small, tmp_path):
    source, later = arrive_in_two_waves(tmp_path, os.path.join(small, "ledger_lines.parquet"), 4)
    out = str(tmp_path / "out")
    jobs.streaming_quarter_totals(spark, small, output_dir=out, source_path=source, max_files_per_trigger=1)
    for p in later:
        shutil.copy(p, source)
    result = jobs.streaming_quarter_totals(spark, small, output_dir=out, source_path=source, max_files_per_trigger=1)
    again = jobs.streaming_quarter_totals(spark, small, output_dir=out, source_path=source)
    expenses = ledger.load_expense_lines(spark, small).where("amount != 0")
    batch = {(r["year"], r["quarter"]): (r["t"], r["n"]) for r in
             expenses.groupBy("year", "quarter").agg({"amount": "sum", "*": "count"})
             .withColumnsRenamed({"sum(amount)": "t", "count(1)": "n"}).collect()}
    for df in (result, again):
        got = {(r["year"], r["quarter"]): (r["total"], r["lines"]) for r in df.collect()}
        assert got == batch


def test_expense_upsert_survives_restart(spark, small, tmp_path):
    source, later = arrive_in_two_waves(tmp_path, os.path.join(small, "ledger_lines.parquet"), 4)
    out = str(tmp_path / "out")
    jobs.stream_expense_upsert(spark, small, output_dir=out, source_path=source, max_files_per_trigger=1)
    for p in later:
        shutil.copy(p, source)
    result = jobs.stream_expense_upsert(spark, small, output_dir=out, source_path=source, max_files_per_trigger=1)
    batch = ledger.consolidate_expenses(spark, small)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_expense_upsert_recovers_from_a_crash_mid_rewrite(spark, small, tmp_path):
    source, later = arrive_in_two_waves(tmp_path, os.path.join(small, "ledger_lines.parquet"), 4)
    for p in later:
        shutil.copy(p, source)
    out = tmp_path / "out"
    jobs.stream_expense_upsert(spark, small, output_dir=str(out), source_path=source, max_files_per_trigger=1)
    # Simulate a crash after the last batch staged its rows but before it finished
    # rewriting the table: its commit marker is gone and one partition it touched too.
    last = max(int(p.name) for p in (out / "_checkpoint" / "commits").iterdir() if p.name.isdigit())
    for marker in (str(last), f".{last}.crc"):
        (out / "_checkpoint" / "commits" / marker).unlink(missing_ok=True)
    staged = read_batches(spark, str(out / "staging" / f"epoch={last}"), CONSOLIDATED_SCHEMA).select("year", "quarter").first()
    shutil.rmtree(out / "consolidated" / f"year={staged['year']}" / f"quarter={staged['quarter']}")
    result = jobs.stream_expense_upsert(spark, small, output_dir=str(out), source_path=source, max_files_per_trigger=1)
    batch = ledger.consolidate_expenses(spark, small)
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_streams_of_empty_tables_keep_their_columns(spark, small, tmp_path):
    for name in ("ledger_lines", "ledger_archives", "operators_active", "operators_cancelled"):
        pq.write_table(pq.read_table(os.path.join(small, f"{name}.parquet")).slice(0, 0), tmp_path / f"{name}.parquet")
    for job in (jobs.stream_expense_upsert, jobs.streaming_quarter_totals, jobs.stream_ledger_archives):
        empty = job(spark, str(tmp_path))
        assert empty.count() == 0 and empty.schema.names == job(spark, small).schema.names

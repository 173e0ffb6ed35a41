"""Physical plans of the core jobs: pruned scans, map-side aggregation, broadcast
registry joins, no single-partition sorts of whole tables and no Python in the hot path."""

import contextlib
import io
import re

import pytest

from saldo.plans import ledger, reports, statistics


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_consolidation_plan(spark, sf01_dir):
    df = ledger.consolidate_expenses(spark, sf01_dir)
    text = formatted(df)
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    ledger_scan = [s for s in scans if "amount_text" in s]
    assert ledger_scan and all(s.count(":") == 4 for s in ledger_scan), ledger_scan
    assert "PushedFilters: [IsNotNull(description)]" in text
    assert "partial_sum" in text
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text


@pytest.mark.parametrize(
    "job", [reports.entity_state_report, reports.dashboard_statistics
            ],
)
def test_no_python_and_one_ledger_scan(spark, sf01_dir, job):
    df = job(spark, sf01_dir)
    text = formatted(df)
    assert "EvalPython" not in text
    assert text.count("ledger_lines.parquet") <= 1


def test_stored_statistics_spare_the_ledger(spark, small_dir, tmp_path):
    out = str(tmp_path)
    statistics.store_tables(spark, small_dir, out)
    read = statistics.answers(spark, out).inputFiles()
    assert read and all(out in path for path in read)
    row = reports.dashboard_statistics(spark, small_dir, stored=out)
    assert all(out in path for path in row.inputFiles())
    assert row.collect() == reports.dashboard_statistics(spark, small_dir).collect()

"""Operators that stop filing, on small ledgers made up for the tests."""

import datetime as dt
import os

import duckdb
from helpers import rows_of_duck, rows_of_spark

from saldo.functions.keys import WHITESPACE
from saldo.streaming.missing_filings import streaming_missing_filings

LINE = "archive string, reg_ans string, landed_at timestamp"


def due(year, quarter):
    return dt.datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1) + dt.timedelta(180)


def store(spark, path, rows):
    spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(path)


def found(df):
    return sorted((r.entity_id, r.year, r.quarter, r.deadline) for r in df.collect())


def test_each_gap_is_reported_once_also_after_a_restart(spark, tmp_path):
    source, out = str(tmp_path / "lines"), str(tmp_path / "out")
    first, exact, late = dt.datetime(2020, 5, 1), due(2020, 2), due(2020, 2) + dt.timedelta(microseconds=1)
    store(spark, source, [
        ("1T2020.zip", " 1", first), ("2T2020.zip", "000001", exact),  # in time to the last instant
        ("1T2020.zip", "2", first), ("1T2020.zip", "2", first), ("2T2020.zip", "2", late),
        ("1T2020.zip", "gone", first), ("1T2020.zip", "", first), ("1T2020.zip", None, first), ("leiame.zip", "3", first),
    ])
    run = lambda: found(streaming_missing_filings(spark, "", out, source))
    missed = [("000002", 2020, 2, exact), ("gone", 2020, 2, exact)]
    assert run() == missed
    assert run() == missed
    store(spark, source, [("3T2020.zip", "2", due(2020, 3)), ("3T2020.zip", "4", due(2020, 3)), ("2T2020.zip", "gone", due(2020, 3))])
    assert run() == sorted([*missed, ("000001", 2020, 3, due(2020, 3)), ("gone", 2020, 3, due(2020, 3))])


def test_whole_table_equals_sql(spark, tables_dir):
    space = "".join(WHITESPACE)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW ledger_lines AS SELECT * FROM read_parquet('{os.path.join(tables_dir, 'ledger_lines.parquet')}')")
    want = f"""
WITH named AS (SELECT trim(reg_ans, '{space}') AS k, landed_at, regexp_extract(archive, '(?:^|[^0-9])(20[0-9]{{2}})(?:[^0-9]|$)', 1) AS y,
                      regexp_extract(archive, '(?:^|[^0-9])([1-4])[-_ ]?[tT]', 1) AS q FROM ledger_lines),
filed AS (SELECT CASE WHEN regexp_full_match(k, '[0-9]{{1,6}}') THEN lpad(k, 6, '0') ELSE k END AS k,
                 make_date(y::int, 3 * q::int - 2, 1) AS start, min(landed_at) AS landed
          FROM named WHERE k <> '' AND y <> '' AND q <> '' GROUP BY ALL),
next AS (SELECT k, landed, start + INTERVAL 3 MONTH AS start, start + INTERVAL 6 MONTH + INTERVAL 180 DAY AS due FROM filed)
SELECT k, year(start)::int, quarter(start)::int, due FROM next n
WHERE landed <= due AND due <= (SELECT max(landed_at) FROM ledger_lines)
  AND NOT EXISTS (SELECT 1 FROM filed f WHERE f.k = n.k AND f.start = n.start AND f.landed <= n.due)"""
    got = rows_of_spark(streaming_missing_filings(spark, tables_dir))
    assert got == rows_of_duck(con, want) and got

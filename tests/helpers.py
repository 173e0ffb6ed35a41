"""Comparison helpers: Spark results against DuckDB statements."""

import datetime
import decimal
import math


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_duck(con, sql):
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)


def assert_same(df, con, sql, ordered=False):
    if ordered:
        got = [tuple(normalise(v) for v in r) for r in df.collect()]
        want = [tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()]
    else:
        got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert close(g, w), (g, w)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b

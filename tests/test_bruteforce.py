"""Jobs without a SQL restatement, checked against plain-Python computations."""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from saldo.plans import audits, browse, ledger, reports

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def frame(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def strip(value):
    return None if value is None else value.strip(WS)


def none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def master_rows(folder):
    rows = {}
    for rank, name in ((1, "operators_active"), (2, "operators_cancelled")):
        for r in frame(folder, name).sort_values("row_no").itertuples():
            key = strip(r.entity_id)
            if key and key not in rows:
                rows[key] = tuple(none(getattr(r, c)) for c in ("tax_id", "legal_name", "category", "state"))
    return rows


def test_registry_conflicts(spark, tables_dir):
    firsts = []
    for name in ("operators_active", "operators_cancelled"):
        f = frame(tables_dir, name).sort_values("row_no")
        firsts.append({})
        for r in f.itertuples():
            firsts[-1].setdefault(strip(r.entity_id), {c: none(getattr(r, c)) for c in ("tax_id", "legal_name", "category", "state")})
    expected = {
        (k, c, a[c], firsts[1][k][c])
        for k, a in firsts[0].items() if k is not None and k in firsts[1]
        for c in a if a[c] != firsts[1][k][c]
    }
    got = {tuple(r) for r in audits.registry_conflicts(spark, tables_dir).collect()}
    assert got == expected


def test_detect_mojibake(spark, tables_dir):
    descriptions = frame(tables_dir, "ledger_lines")["description"].dropna()
    pattern = re.compile("[ÃÂ][\u0080-¿]")
    counts = Counter(d for d in descriptions if pattern.search(d))

    def repair(text):
        try:
            return text.encode("latin-1").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            return None

    expected = {(d, n, repair(d)) for d, n in counts.items()}
    got = {tuple(r) for r in audits.detect_mojibake(spark, tables_dir).collect()}
    assert got == expected


def name_key(name):
    bare = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return " ".join(bare.upper().split()) or None


def test_namesake_groups(spark, tables_dir):
    groups = defaultdict(lambda: (set(), set()))
    for key, (tax, name, cat, state) in master_rows(tables_dir).items():
        if name is not None and name_key(name):
            groups[name_key(name)][0].add(key)
            groups[name_key(name)][1].add(name)
    expected = {(k, len(e), len(v)) for k, (e, v) in groups.items() if len(e) >= 2}
    assert {tuple(r) for r in audits.namesake_groups(spark, tables_dir).collect()} == expected


def test_link_entity_groups(spark, tables_dir):
    rows = master_rows(tables_dir)
    parent = {k: k for k in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = defaultdict(list)
    for key, (tax, name, _, _) in rows.items():
        digits = re.sub("[^0-9]", "", tax) if tax is not None else ""
        if len(digits) == 14:
            hubs["root:" + digits[:8]].append(key)
        if name is not None and name_key(name):
            hubs["name:" + name_key(name)].append(key)
    for members in hubs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for k in rows:
        comps[find(k)].append(k)
    expected = {(k, min(c), len(c)) for c in comps.values() for k in c}
    assert {tuple(r) for r in audits.link_entity_groups(spark, tables_dir).collect()} == expected


def test_heavy_hitters_bounds(spark, tables_dir):
    keys = [strip(k) for k in frame(tables_dir, "ledger_lines")["reg_ans"] if k is not None]
    counts, n = Counter(keys), len(keys)
    got = {r["entity_id"]: r for r in audits.approx_heavy_hitter_entities(spark, tables_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for key, row in got.items():
        assert counts[key] >= 0.005 * n
        assert abs(row["lines_estimate"] - counts[key]) <= 0.01 * counts[key]
        assert row["share"] == pytest.approx(row["lines_estimate"] / n)


def test_tag_archive_periods(spark, tables_dir):
    names = set(frame(tables_dir, "ledger_lines")["archive"]) | set(frame(tables_dir, "ledger_archives")["name"])

    def rule(name, year_re, quarter_re):
        y, q = re.search(year_re, name), re.search(quarter_re, name)
        return (int(y.group(1)), int(q.group(1))) if y and q else (None, None)

    expected = {
        (n, *rule(n, r"(20[0-9]{2})", r"([1-4])[tT]"),
         *rule(n, r"(?<![0-9])(20[0-9]{2})(?![0-9])", r"(?<![0-9])([1-4])[-_ ]?[tT]"))
        for n in names if n is not None
    }
    assert {tuple(r) for r in audits.tag_archive_periods(spark, tables_dir).collect()} == expected


def test_approximate_summaries(spark, tables_dir):
    consolidated = ledger.consolidate_expenses(spark, tables_dir).toPandas()
    for r in reports.approx_amount_quantiles(spark, tables_dir).collect():
        amounts = sorted(float(a) for a in consolidated[(consolidated.year == r["year"]) & (consolidated.quarter == r["quarter"])].amount)
        assert r["rows"] == len(amounts)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = amounts[max(math.ceil(q * len(amounts)), 1) - 1]
            assert abs(got - exact) <= 0.05 * abs(exact) + 1e-9
    for r in reports.approx_distinct_entities_by_state(spark, tables_dir).collect():
        exact = consolidated[consolidated.state == r["state"]].entity_id.dropna().nunique()
        assert abs(r["distinct_entities"] - exact) <= 0.05 * exact


def test_paging_rejects_bad_arguments(spark, sf01_dir):
    for page, limit in ((0, 10), (1, 0), (1, 101)):
        with pytest.raises(ValueError):
            browse.search_entities(spark, sf01_dir, page=page, limit=limit)
    with pytest.raises(Exception):
        browse.search_entities_regex(spark, sf01_dir, pattern="(")
    empty = browse.search_entities(spark, sf01_dir, term="", page=1000, limit=10)
    assert empty.count() == 0


def test_pages_tile_the_result(spark, sf01_dir):
    full = [r["tax_id"] for r in browse.entity_directory(spark, sf01_dir).collect()]
    tiled = []
    for page in range(1, math.ceil(len(full) / 7) + 1):
        rows = browse.search_entities(spark, sf01_dir, term="", page=page, limit=7).collect()
        assert all(r["total_items"] == len(full) and r["total_pages"] == math.ceil(len(full) / 7) for r in rows)
        tiled += [r["tax_id"] for r in rows]
    assert tiled == full


def test_regex_search_uses_the_java_dialect(spark, sf01_dir):
    letters = browse.search_entities_regex(spark, sf01_dir, pattern=r"^\p{L}", page=1, limit=100)
    assert letters.count() > 0

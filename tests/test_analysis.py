"""Subtotals, ranges of quarters, claims ratios, restatements and statistical screening."""

import datetime
import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from math import log

import pytest
from helpers import assert_same

from saldo.operators.accounts import claims_ratio
from saldo.operators.restatements import expense_versions
from saldo.operators.screening import SHORTEST_LEVEL, cut_levels, expense_levels, first_digits, flag_unlikely
from saldo.operators.summaries import expense_cube, period_ranges, period_summaries
from saldo.plans import analysis

CASES = [
    (analysis.expense_cube, analysis.EXPENSE_CUBE_SQL),
    (analysis.claims_ratio, analysis.CLAIMS_RATIO_SQL),
    (analysis.track_expense_restatements, analysis.TRACK_EXPENSE_RESTATEMENTS_SQL),
    (analysis.first_digit_audit, analysis.FIRST_DIGIT_AUDIT_SQL),
]
CONSOLIDATED = "entity_id string, state string, category string, year int, quarter int, amount decimal(18,2), conforming boolean"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_every_subtotal_equals_its_own_sum(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "1", "2", "3"]), rng.choice("AB"), rng.choice("xy"), rng.choice([2020, 2021]), rng.choice([1, 2]),
         rng.choice([None, Decimal(rng.randint(-500, 500))]), rng.random() < 0.5)
        for _ in range(60)
    ]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in expense_cube(spark.createDataFrame(rows, CONSOLIDATED)).collect()}
    for key, got in found.items():
        mine = [r for r in rows if all(k is None or k == v for k, v in zip(key, r[1:5], strict=True))]
        amount, conforming = sum(r[5] or 0 for r in mine), sum(r[5] or 0 for r in mine if r[6])
        assert got == (amount, conforming, len({r[0] for r in mine} - {None}), len(mine))
    keys = {(s, c, *t) for r in rows for s in (r[1], None) for c in (r[2], None) for t in ((r[3], r[4]), (r[3], None), (None, None))}
    assert set(found) == keys


def test_ranges_are_close_to_the_rows_they_sum_up(spark):
    rng = random.Random(2)
    rows = [
        (str(rng.randint(1, 3000)), state, "x", 2020 + q // 4, q % 4 + 1, Decimal(rng.randint(1, 10**6)), True)
        for state, quarters in (("A", (0, 1, 4, 5)), ("B", (2,))) for q in quarters for _ in range(1500)
    ] + [(None, "C", "x", 2021, 1, None, False)]
    found = period_ranges(period_summaries(spark.createDataFrame(rows, CONSOLIDATED))).collect()
    periods = sorted({r[3] * 10 + r[4] for r in rows})
    expected = {(s, a, b) for s in "ABC" for a in periods for b in periods if any(r[1] == s and a <= r[3] * 10 + r[4] <= b for r in rows)}
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(expected)
    for state, first, last, amount, entities, median in found:
        mine = [r for r in rows if r[1] == state and first <= r[3] * 10 + r[4] <= last]
        amounts = [r[5] for r in mine if r[5] is not None]
        assert amount == sum(amounts)
        distinct = len({r[0] for r in mine} - {None})
        assert abs(entities - distinct) <= 0.05 * distinct
        if not amounts:
            assert median is None
            continue
        enough = 0.45 * len(amounts)
        assert sum(a <= median for a in amounts) >= enough and sum(a >= median for a in amounts) >= enough


def test_claims_ratio_counts_sub_accounts_once(spark):
    rows = [
        ("1", "41", 50), ("1", "411", 40), ("1", "31", 200),  # the accounts themselves
        ("2", "411", 30), ("2", "4111", 30), ("2", "412", 5), ("2", "311", 70),  # sub-accounts only
        ("3", "41", 5), ("3", "31", -5), (None, "41", 1), ("4", "42", 9),
    ]
    balances = spark.createDataFrame([(e, 2020, 1, c, Decimal(b)) for e, c, b in rows], "entity_id string, year int, quarter int, code string, balance decimal(38,2)")
    found = {r.entity_id: (r.claims, r.premiums, r.ratio_pct) for r in claims_ratio(balances).collect()}
    assert found == {"1": (50, 200, 25.0), "2": (35, 70, 50.0), "3": (5, -5, None), None: (1, None, None)}


def test_versions_end_when_a_later_archive_changes_or_lacks_the_sum(spark):
    day = [datetime.datetime(2020, 1, d) for d in range(1, 6)]
    archives = spark.createDataFrame([(f"a{i}", 2019, 4, day[i]) for i in range(5)], "archive string, year int, quarter int, landed_at timestamp")
    lines = [("1", 0, 7), ("1", 0, 3), ("1", 1, 10), ("1", 2, 12), ("1", 4, 12), (None, 3, 5), ("2", 0, 0), ("3", 0, 4), ("3", 0, -4)]
    expenses = spark.createDataFrame([(e, 2019, 4, f"a{i}", Decimal(a)) for e, i, a in lines], "entity_id string, year int, quarter int, archive string, amount decimal(18,2)")
    found = {(r.entity_id, r.version): tuple(r)[4:] for r in expense_versions(expenses, archives).collect()}
    assert found == {
        ("1", 1): (10, 10, "a0", day[0], day[2]),
        ("1", 2): (12, 2, "a2", day[2], day[3]),
        ("1", 3): (12, 12, "a4", day[4], None),
        (None, 1): (5, 5, "a3", day[3], day[4]),
        ("3", 1): (0, 0, "a0", day[0], day[1]),
    }


def test_made_up_amounts_are_flagged(spark):
    rng = random.Random(3)
    rows = []
    for operator in range(60):
        for _ in range(300):
            honest = 10 ** rng.uniform(1, 6)
            # Made up for the test: three operators invent amounts with evenly spread first digits.
            amount = rng.randint(1000, 9999) if operator < 3 else honest
            rows.append((str(operator), Decimal(round(amount * rng.choice([1, -1]), 2)).quantize(Decimal("0.01"))))
    rows += [("few", Decimal(9))] * 109 + [("few", Decimal(0)), ("few", None), (None, Decimal(1))]
    amounts = spark.createDataFrame(rows, "entity_id string, amount decimal(18,2)")
    found = flag_unlikely(first_digits(amounts)).collect()
    assert len(found) == 60
    assert {r.entity_id for r in found if r.flagged} == {"0", "1", "2"}
    assert flag_unlikely(first_digits(amounts.limit(0))).collect() == []
    tenfold = first_digits(amounts.selectExpr("entity_id", "cast(amount * -10 as decimal(18,2)) amount"))
    assert {(r.entity_id, *r.digits) for r in tenfold.collect()} == {(r.entity_id, *r.digits) for r in found}


def cheapest_by_trial(amounts):
    """The best of all ways to cut the series, in exact arithmetic."""
    n = len(amounts)

    def spread(part):
        return sum(Fraction(a) ** 2 for a in part) - Fraction(sum(part)) ** 2 / len(part)

    per_level = Fraction(2 * log(n)) * spread(amounts) / (n - 1) if n > 1 else 0
    ways = []
    for levels in range(1, max(1, n // SHORTEST_LEVEL) + 1):
        for cuts in combinations(range(1, n), levels - 1):
            bounds = (0, *cuts, n)
            parts = [amounts[a:b] for a, b in zip(bounds, bounds[1:])]
            if levels == 1 or min(map(len, parts)) >= SHORTEST_LEVEL:
                ways.append((sum(map(spread, parts)) + levels * per_level, levels, bounds[:-1]))
    return min(ways)[2]


def test_levels_equal_the_best_of_all_cuts():
    rng = random.Random(4)
    series = [[7] * 12, [1, 1, 1, 1, 5, 9, 9, 9, 9], [3], [1, 2, 3, 50, 60, 70, 80], [10**17] * 5 + [-(10**17)] * 5]
    series += [[rng.choice([0, 100]) + rng.randint(0, spread) for _ in range(rng.randint(1, 15))] for spread in (0, 3, 60) for _ in range(40)]
    series += [[level + rng.randint(0, 9) for level in (0, 100, 20) for _ in range(5)] for _ in range(10)]
    for amounts in series:
        found = cut_levels(amounts)
        assert tuple(start for start, _, _ in found) == cheapest_by_trial(amounts), amounts
        assert sum(length for _, length, _ in found) == len(amounts)
        assert [f[:2] for f in cut_levels([a + 12345 for a in amounts])] == [f[:2] for f in found]


def test_expense_levels_name_the_first_quarter_of_each_level(spark):
    rows = [("1", 2019 + i // 4, i % 4 + 1, Decimal(10 if i < 5 else 30)) for i in range(10)] + [("1", 2030, 1, None), (None, 2019, 1, Decimal(1)), ("2", 2020, 2, Decimal("1.5"))]
    sums = spark.createDataFrame(rows, "entity_id string, year int, quarter int, amount decimal(18,2)").repartition(3)
    assert sorted(tuple(r) for r in expense_levels(sums).collect()) == [
        ("1", 1, 2019, 1, 5, 10.0, None), ("1", 2, 2020, 2, 5, 30.0, 20.0), ("2", 1, 2020, 2, 1, 1.5, None),
    ]

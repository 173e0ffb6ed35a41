"""Account levels, balance movements and the ABC curve, on hand-made rows."""

from decimal import Decimal

from saldo.operators.accounts import leaf_totals, movements
from saldo.operators.reports import abc_curve
from saldo.sources.links import extract_links

SCHEMA = "entity_id string, year int, quarter int, account_code string, amount decimal(18,2), opening_text string"


def expenses(spark, *rows):
    return spark.createDataFrame([(e, 2020, 1, code, None if a is None else Decimal(a), o) for e, code, a, o in rows], SCHEMA)


def test_only_the_lowest_accounts_count(spark):
    rows = expenses(
        spark,
        ("1", "41", 30, None), ("1", " 411.0", 10, None), ("1", "411", 5, None), ("1", "412", 15, None),
        ("1", None, 1, None), ("1", "", 2, None), ("1", "4121", 0, None),
        (None, "41", 7, None), ("2", "411", None, None),
    )
    found = {r.entity_id: (r.amount, r.parent_lines, r.parent_amount) for r in leaf_totals(rows).collect()}
    assert found == {"1": (33, 1, 30), None: (7, 0, 0)}


def test_movements_need_both_balances(spark):
    rows = expenses(
        spark, ("1", "41", 30, "10,00"), ("1", "411", 30, "25,00"), ("1", "4111", 9, None), ("1", "42", 5, "5,00"), ("2", "41", 4, None)
    )
    found = {r.entity_id: (r.movement, r.lines, r.unusable_lines) for r in movements(rows).collect()}
    assert found == {"1": (5, 2, 1), "2": (None, 0, 1)}


def test_abc_curve(spark):
    def curve(*totals):
        report = spark.createDataFrame([(str(i), "SP", Decimal(t)) for i, t in enumerate(totals)], "legal_name string, state string, total decimal(18,2)")
        return [tuple(r)[0:2] + tuple(r)[4:] for r in abc_curve(report.repartition(3)).orderBy("position").collect()]

    assert curve(10, 80, 6, 5, -1) == [(1, "1", 80, 80, "A"), (2, "0", 90, 90, "B"), (3, "2", 96, 96, "B"), (4, "3", 101, 101, "C"), (5, "4", 100, 100, "C")]
    assert curve(-1) == [(1, "0", -1, None, None)]
    assert curve() == []


def test_links_skip_comments_and_allow_quoted_brackets(spark):
    html = """<a title="a > b" href="x/">x</a><!-- <a href="old/">old</a> --><a data-n=1 href='y"/'>y</a><a href="z">z</a><!-- <a href="w">"""
    pages = spark.createDataFrame([("https://host.example/", 200, html)], "url string, status int, html string")
    assert [r.href for r in extract_links(pages).orderBy("pos").collect()] == ["x/", 'y"/', "z"]

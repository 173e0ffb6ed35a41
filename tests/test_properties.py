"""Properties: money is conserved, the registry join keeps rows, file layout changes
nothing, and amount parsing agrees with a plain-Python reference."""

import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saldo.functions.amounts import parse_amount
from saldo.operators.expenses import sum_by_operator_quarter
from saldo.plans import ledger, reports


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_money_is_conserved(spark, sf01_dir):
    lines = ledger.extract_expense_lines(spark, sf01_dir).where("amount != 0")
    consolidated = ledger.consolidate_expenses(spark, sf01_dir)
    report = reports.entity_state_report(spark, sf01_dir)
    by_state = reports.totals_by_state(spark, sf01_dir)
    expected = total(lines, "amount")
    assert total(consolidated, "amount") == expected
    assert total(report, "total") == expected
    assert total(by_state, "total") == expected


def test_registry_join_keeps_rows(spark, sf01_dir):
    sums = sum_by_operator_quarter(ledger.extract_expense_lines(spark, sf01_dir))
    assert ledger.consolidate_expenses(spark, sf01_dir).count() == sums.count()


def test_file_layout_changes_nothing(spark, sf01_dir, tmp_path):
    split = tmp_path / "tables"
    split.mkdir()
    for name in ("operators_active", "operators_cancelled"):
        os.symlink(os.path.join(sf01_dir, f"{name}.parquet"), split / f"{name}.parquet")
    table = pq.read_table(os.path.join(sf01_dir, "ledger_lines.parquet"))
    folder = split / "ledger_lines.parquet"
    folder.mkdir()
    step = -(-table.num_rows // 7)
    for i in range(7):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet", row_group_size=997)
    a = ledger.consolidate_expenses(spark, sf01_dir)
    b = ledger.consolidate_expenses(spark, str(split))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def reference_amount(text):
    if text is None:
        return None
    cleaned = text.strip(SPACE).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None
    try:
        value = Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


amount_texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t0123456789.,-+eE", max_size=14),
    st.from_regex(r"\s?-?[0-9]{1,3}(\.[0-9]{3}){0,5},[0-9]{1,3}\s?", fullmatch=True),
    st.text(max_size=6),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=40))
def test_parse_amount_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [reference_amount(t) for t in texts]

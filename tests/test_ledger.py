from helpers import assert_same

from saldo.plans import ledger


def test_extract_expense_lines(spark, tables_dir, duck):
    assert_same(ledger.extract_expense_lines(spark, tables_dir), duck, ledger.EXTRACT_EXPENSE_LINES_SQL)


def test_build_operator_master(spark, tables_dir, duck):
    assert_same(ledger.build_operator_master(spark, tables_dir), duck, ledger.BUILD_OPERATOR_MASTER_SQL)


def test_consolidate_expenses(spark, tables_dir, duck):
    df = ledger.consolidate_expenses(spark, tables_dir)
    assert df.columns == [
        "entity_id", "tax_id", "legal_name", "category", "state", "year", "quarter", "amount",
        "tax_id_ok", "name_ok", "amount_ok", "conforming",
    ]
    assert_same(df, duck, ledger.CONSOLIDATE_EXPENSES_SQL)


def test_consolidate_expenses_lenient(spark, tables_dir, duck):
    df = ledger.consolidate_expenses_lenient(spark, tables_dir)
    assert_same(df, duck, ledger.CONSOLIDATE_EXPENSES_LENIENT_SQL)
    default_periods = {tuple(r) for r in ledger.consolidate_expenses(spark, tables_dir).select("year", "quarter").distinct().collect()}
    lenient_periods = {tuple(r) for r in df.select("year", "quarter").distinct().collect()}
    assert lenient_periods - default_periods

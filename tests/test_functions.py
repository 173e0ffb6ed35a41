"""Column functions on small made-up values, including odd ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.functions.amounts import parse_amount
from saldo.functions.currency import format_brl
from saldo.functions.keys import has_text, trim_all
from saldo.functions.periods import archive_period
from saldo.functions.tax_ids import tax_id_problem, tax_id_valid
from saldo.functions.text import name_key, repair_mojibake
from saldo.functions.urls import resolve_url


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


AMOUNTS = [
    ("1.234,56", Decimal("1234.56")), ("-0,01", Decimal("-0.01")), (" 12,5 ", Decimal("12.50")),
    ("1e3", Decimal("1000.00")), ("1234.56", Decimal("123456.00")), ("0,001", Decimal("0.00")),
    ("0,005", Decimal("0.01")), ("\t7,10 ", Decimal("7.10")), ("", None), ("(1,00)", None),
    ("R$ 1,00", None), ("NaN", None), ("inf", None), ("abc", None), ("12345678901234567", None),
    ("١٢", None), (None, None),
]


def test_parse_amount(spark):
    got = one_column(spark, [a for a, _ in AMOUNTS], parse_amount)
    assert got == [b for _, b in AMOUNTS]


def test_trim_and_text(spark):
    assert one_column(spark, [" 001017 ", "\t001017", "001017 ", "  ", None], trim_all) == [
        "001017", "001017", "001017", "", None,
    ]
    assert one_column(spark, ["A", "  ", "\t　", "", None], has_text) == [True, False, False, False, False]


def test_archive_periods(spark):
    names = ["1T2025.zip", "2013-1t.zip", "20130416_1T2012.zip", "20120614_2011_1_trimestre.zip",
             "2024_1_trim.zip", "3-Trimestre.zip", "4T2019.ZIP"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    y, q = archive_period(F.col("name"))
    ly, lq = archive_period(F.col("name"), lenient=True)
    rows = [tuple(r) for r in df.select(y, q, ly, lq).collect()]
    assert rows == [
        (2025, 1, 2025, 1), (2013, 1, 2013, 1), (2013, 1, 2012, 1), (None, None, 2011, 1),
        (None, None, 2024, 1), (None, None, None, None), (2019, 4, 2019, 4),
    ]


def test_tax_ids(spark):
    valid = ["11222333000181", "11.222.333/0001-81", "01234567000195"]
    invalid = ["11222333000182", "00000000000000", "191", "NAO_ENCONTRADO", None]
    assert one_column(spark, valid + invalid, lambda c: tax_id_valid("v")) == [True] * 3 + [False] * 5
    assert one_column(spark, invalid, lambda c: tax_id_problem("v")) == [
        "check_digit", "repeated_digit", "wrong_length", "wrong_length", "null",
    ]


def test_format_currency(spark):
    values = [Decimal("-1234.50"), Decimal("0.00"), Decimal("1234567.89"), None, Decimal("0.05")]
    got = one_column(spark, values, format_brl, "decimal(18,2)")
    nb = " "
    assert got == [f"-R${nb}1.234,50", f"R${nb}0,00", f"R${nb}1.234.567,89", f"R${nb}0,00", f"R${nb}0,05"]


def test_name_key_ignores_accents_case_and_spacing(spark):
    names = ["Saúde  Boa", "SAUDE BOA", "saúde boa", " saúde\tboa ", "   ", None]
    assert one_column(spark, names, name_key) == ["SAUDE BOA"] * 4 + [None, None]


def test_repair_mojibake(spark):
    assert one_column(spark, ["DisponÃ­vel", "Disponível", "Ã\u0080x", "Ã(", "€Ã­"], repair_mojibake) == [
        "Disponível", None, "Àx", None, None,
    ]


@pytest.mark.parametrize(
    "base,href,link",
    [
        ("https://h.example/a/b/", "?C=N;O=D", "https://h.example/a/b/?C=N;O=D"),
        ("https://h.example/a/b/", "/pda/", "https://h.example/pda/"),
        ("https://h.example/a/b/", "../c.zip", "https://h.example/a/c.zip"),
        ("https://h.example/a/b/", "x.zip", "https://h.example/a/b/x.zip"),
        ("https://h.example/a/b/", "https://o.example/y", "https://o.example/y"),
        ("https://h.example/a/b/", "//o.example/z", "https://o.example/z"),
    ],
)
def test_resolve_url(spark, base, href, link):
    df = spark.createDataFrame([(base, href)], "b string, h string")
    assert df.select(resolve_url(F.col("b"), F.col("h"))).first()[0] == link

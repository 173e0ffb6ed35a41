"""A small hand-made filing, from ZIP archives and registries through every output.

All names, keys and amounts are made up for the test.
"""

from decimal import Decimal as D

import pandas as pd
import pytest
from fixtures import LANDED, ledger_frame, registry_frame, write_tables, zip_bytes

from saldo.plans import reports

ACTIVE = [
    ("000101", "11222333000181", "ALFA SAÚDE", "Medicina de Grupo", "SP"),
    ("000102", "11444777000161", "BETA MED", "Cooperativa", "RJ"),
    ("000103", "11222333000182", "GAMA VIDA", "Autogestão", "SP"),
]
CANCELLED = [
    ("000102", "11444777000161", "BETA ANTIGA", "Cooperativa", "MG"),
    ("000104", "01234567000195", "DELTA ASSISTÊNCIA", None, "MG"),
]
Q1 = [("000101", "411", "EVENTOS CONHECIDOS", "1.000,00"), ("000101", "412", "Sinistros a liquidar", "500,00"),
      ("000101", "311", "CONTRAPRESTAÇÕES", "9.999,00"), (" 000102 ", "411", "EVENTOS", "200,00"),
      ("000103", "411", "EVENTOS", "-50,00"), ("000104", "411", "EVENTOS", "100,00"),
      ("000999", "411", "EVENTOS", "70,00")]
Q2 = [("000101", "411", "EVENTOS", "1.800,00"), ("000102", "411", "EVENTOS", "0,00"),
      ("000102", "412", "EVENTOS", "abc"), ("000103", "411", "EVENTOS", "30,00"),
      ("000103", "412", "EVENTOS", "-30,00")]
Q3 = [("000101", "411", "EVENTOS", "2.100,00"), ("000102", "411", "EVENTOS", "500,00"),
      ("000103", "411", "EVENTOS", "400,00"), ("000998", "411", "EVENTOS", "30,00")]


def _text(header, rows, order):
    lines = [";".join(header)]
    for row in rows:
        values = dict(zip(("REG", "CODE", "DESC", "AMOUNT"), row))
        lines.append(";".join(f'"{values[k]}"' if k == "REG" and values[k].startswith(" ") else values[k] for k in order))
    return "\r\n".join(lines) + "\r\n"


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    q1 = _text(["REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"], Q1, ("REG", "CODE", "DESC", "AMOUNT"))
    q2 = _text(["reg_ans", "CD_CONTA", "Descrição", "SALDO_FINAL"], Q2, ("REG", "CODE", "DESC", "AMOUNT"))
    q3 = _text(["VL_SALDO_FINAL", "REG_ANS", "DESCRICAO", "CD_CONTA_CONTABIL"], Q3, ("AMOUNT", "REG", "DESC", "CODE"))
    archives = pd.DataFrame(
        [
            (f"/landing/{name}", name, LANDED, len(data), data)
            for name, data in [
                ("1T2025.zip", zip_bytes({"1T2025.csv": q1.encode("utf-8")})),
                ("2T2025.zip", zip_bytes({"2T2025.txt": q2.encode("latin-1")})),
                ("3T2025.zip", zip_bytes({"3T2025.csv": q3.encode("utf-8")})),
            ]
        ],
        columns=["path", "name", "modified_at", "length", "content"],
    )
    return str(
        write_tables(
            tmp_path_factory.mktemp("golden"),
            operators_active=registry_frame(ACTIVE),
            operators_cancelled=registry_frame(CANCELLED),
            ledger_archives=archives,
            ledger_lines=ledger_frame({"1T2025.zip": Q1, "2T2025.zip": Q2, "3T2025.zip": Q3}),
        )
    )


EXPECTED = {
    ("000101", 1): D("1500.00"), ("000101", 2): D("1800.00"), ("000101", 3): D("2100.00"),
    ("000102", 1): D("200.00"), ("000102", 3): D("500.00"),
    ("000103", 1): D("-50.00"), ("000103", 2): D("0.00"), ("000103", 3): D("400.00"),
    ("000104", 1): D("100.00"), ("000998", 3): D("30.00"), ("000999", 1): D("70.00"),
}


def _by_key(rows):
    return {(r["entity_id"], r["quarter"]): r for r in rows}


def test_report_and_summaries(spark, golden_dir):
    report = [tuple(r) for r in reports.entity_state_report(spark, golden_dir).collect()]
    assert report == [
        ("ALFA SAÚDE", "SP", D("5400.00"), D("1800.00"), D("300.00")),
        ("BETA MED", "RJ", D("700.00"), D("350.00"), D("212.13")),
        ("GAMA VIDA", "SP", D("350.00"), D("116.67"), D("246.64")),
        ("DELTA ASSISTÊNCIA", "MG", D("100.00"), D("100.00"), D("0.00")),
        ("OPERADORA_NAO_IDENTIFICADA", "XX", D("100.00"), D("50.00"), D("28.28")),
    ]
    q = reports.quality_summary(spark, golden_dir).first()
    assert (q["rows"], q["non_conforming"]) == (11, 5)
    m = reports.market_summary(spark, golden_dir).first()
    assert (m["total_amount"], m["mean_amount"], m["companies"]) == (D("2650.00") + D("4000.00"), D("604.55"), 5)
    states = [(r["state"], r["total"]) for r in reports.top_states(spark, golden_dir).collect()]
    assert states == [("SP", D("5750.00")), ("RJ", D("700.00")), ("MG", D("100.00")), ("XX", D("100.00"))]

"""Registry deliveries, historical identities and operator documents, on made-up rows."""

import datetime

import pandas as pd
import pytest
from fixtures import LANDED, write_tables, zip_bytes
from helpers import assert_same

from saldo.operators.registry_versions import VERSION_COLUMNS
from saldo.plans import browse, registries

FIRST, SECOND, THIRD = (datetime.datetime(2024, month, 10) for month in (2, 5, 8))
HEADER = "REG_ANS;CD_CONTA;DESCRICAO;SALDO_FINAL\n"


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    texts = [
        ("/r/1/Cadop.csv", FIRST, "﻿CD_NOTA;CNPJ;NM_RAZAO_SOCIAL;UF\r\n 1 ;11222333000181;\"ALFA\nUM\";SP\r\n\r\n1;x;SEGUNDA;SP\r\n".encode()),
        ("/r/1/cadop_CANCELADAS.csv", FIRST, "UF;Registro_ANS \n1;9\nRJ;2\nSP;NULL\n".encode()),
        ("/r/2/cadop.csv", SECOND, b"\xef\xbb\xbf" + "REGISTRO_ANS;RAZAO_SOCIAL;UF;CNPJ\n1;ALFA É;SP;11222333000181\n".encode("latin-1")),
        ("/r/3/cadop.csv", THIRD, "REGISTRO_ANS;RAZAO_SOCIAL;UF;CNPJ\n1;ALFA É;SP;11222333000181\n3;TRES;MG;\n".encode()),
        ("/r/3/cadop_b.csv", THIRD, b""),
        ("/r/3/dicionario_cadop.csv", THIRD, b"CAMPO;X\n1;2\n"),
        ("/r/3/leiame.txt", THIRD, b"REGISTRO_ANS\n5\n"),
    ]
    registry = pd.DataFrame([(p, p.rsplit("/", 1)[1], t, len(c), c) for p, t, c in texts], columns=["path", "name", "delivered_at", "length", "content"])
    lines = {q: HEADER + "".join(f"{key};41;EVENTOS;{q},00\n" for key in ("1", "3", "4")) for q in (1, 2)}
    archives = [(f"/l/{q}T2024.zip", f"{q}T2024.zip", LANDED, 1, zip_bytes({"a.csv": text.encode()})) for q, text in lines.items()]
    archives = pd.DataFrame(archives, columns=["path", "name", "modified_at", "length", "content"])
    return str(write_tables(tmp_path_factory.mktemp("delivered"), registry_files=registry, ledger_archives=archives))


def test_records_of_every_layout(spark, delivered, tmp_path):
    landing = str(tmp_path / "landing")
    for _ in range(2):  # the second run finds nothing new
        found = registries.ingest_registry_files(spark, delivered, landing_dir=landing)
        assert {(r.path[3:], r.record_no, r.source, *r[4:]) for r in found.collect()} == {
            ("1/Cadop.csv", 1, "active", " 1 ", "11222333000181", "ALFA\nUM", None, "SP"),
            ("1/Cadop.csv", 2, "active", "1", "x", "SEGUNDA", None, "SP"),
            ("1/cadop_CANCELADAS.csv", 1, "cancelled", "9", None, None, None, "1"),
            ("1/cadop_CANCELADAS.csv", 2, "cancelled", "2", None, None, None, "RJ"),
            ("1/cadop_CANCELADAS.csv", 3, "cancelled", None, None, None, None, "SP"),
            ("2/cadop.csv", 1, "active", "1", "11222333000181", "ALFA É", None, "SP"),
            ("3/cadop.csv", 1, "active", "1", "11222333000181", "ALFA É", None, "SP"),
            ("3/cadop.csv", 2, "active", "3", None, "TRES", None, "MG"),
        }
        assert found.count() == 8


def test_versions_open_where_details_change(spark, delivered, tmp_path):
    records = registries.ingest_registry_files(spark, delivered)
    step_by_step = str(tmp_path / "steps")
    for moment in (FIRST, SECOND, THIRD, THIRD):
        merged = registries.merge_deliveries(step_by_step, records.where(records.delivered_at == moment))
    at_once = registries.track_operator_changes(spark, delivered)
    for versions in (merged, at_once):
        assert versions.columns == list(VERSION_COLUMNS)
        assert sorted((r.entity_id, r.version, r.legal_name or "", r.valid_from, r.valid_to) for r in versions.collect()) == [
            ("1", 1, "ALFA\nUM", FIRST, SECOND), ("1", 2, "ALFA É", SECOND, None), ("2", 1, "", FIRST, None),
            ("3", 1, "TRES", THIRD, None), ("9", 1, "", FIRST, None),
        ]


def test_documents_hold_every_row_and_serve_lookups(spark, tables_dir, duck, tmp_path):
    documents = browse.publish_operator_documents(spark, tables_dir, output_dir=str(tmp_path))
    assert_same(documents, duck, browse.PUBLISH_OPERATOR_DOCUMENTS_SQL)
    key = documents.where("tax_id != 'NAO_ENCONTRADO'").first()
    found = browse.lookup_entity(spark, "no ledger is read", tax_id=key.tax_id, stored=str(tmp_path / "consolidated"))
    assert found.first() == key[:5]
    page = browse.entity_history(spark, "no ledger is read", tax_id=key.tax_id, stored=str(tmp_path / "consolidated"), limit=10)
    assert page.first().total_items == len(key.history)

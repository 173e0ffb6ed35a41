"""Link extraction and crawler selection on hand-written pages (made up for the test)."""

import datetime

import pandas as pd
import pytest
from fixtures import write_tables

from saldo.plans import discovery

ROOT = "https://opendata.example/pda/demonstracoes_contabeis/"
AT = datetime.datetime(2026, 1, 1)


def page(url, body, status=200):
    return (url, AT, status, f"<html><body>{body}</body></html>")


@pytest.fixture(scope="module")
def pages_dir(tmp_path_factory):
    pages = [
        page(ROOT, '<a href="?C=N;O=D">N</a><A HREF="/pda/">up</A><a name="x">x</a>'
                   '<a href="2024/">2024/</a><a href = \'2025/\' >2025/</a><a href="20xx/">x</a>'
                   '<a href="2026_previa/">p</a><a href="leiame.txt">l</a>'),
        page(ROOT + "2025/", '<a href="1T2025.zip">1</a><a href="LEIAME.pdf">p</a>'
                             '<a href="https://opendata.example/pda/demonstracoes_contabeis/2025/2T2025.ZIP">2</a>'),
        page(ROOT + "2024/", '<a href="/pda/demonstracoes_contabeis/2024/1T2024.zip">1</a>'
                             '<a href="2024_2_trim.zip">2</a><a href="3T2024.zip">3</a><a href="4T2024.zip">4</a>'),
        page("https://opendata.example/pda/operadoras_ativas/",
             '<a href="dicionario_cadop.pdf">d</a><a href="relatorio_cadop_ativas.csv">a</a>'),
        page("https://opendata.example/pda/operadoras_canceladas/", "<a href='x.csv'>x</a>"),
        page("https://opendata.example/pda/operadoras_suspensas/", "<a href='Relatorio_cadop_suspensas.csv'>s</a>", 404),
    ]
    frame = pd.DataFrame(pages, columns=["url", "fetched_at", "status", "html"])
    return str(write_tables(tmp_path_factory.mktemp("pages"), listing_pages=frame))


def test_extract_links(spark, pages_dir):
    root = [(r["pos"], r["href"], r["link"]) for r in
            discovery.extract_links(spark, pages_dir).where(f"url = '{ROOT}'").orderBy("pos").collect()]
    assert root[:5] == [
        (1, "?C=N;O=D", ROOT + "?C=N;O=D"),
        (2, "/pda/", "https://opendata.example/pda/"),
        (3, "2024/", ROOT + "2024/"),
        (4, "2025/", ROOT + "2025/"),
        (5, "20xx/", ROOT + "20xx/"),
    ]
    assert len(root) == 7


def test_discover_ledger_archives(spark, pages_dir):
    got = [tuple(r) for r in discovery.discover_ledger_archives(spark, pages_dir).collect()]
    assert got == [
        (1, "2025", "1T2025.zip", ROOT + "2025/1T2025.zip"),
        (2, "2025", ROOT + "2025/2T2025.ZIP", ROOT + "2025/2T2025.ZIP"),
        (3, "2024", "/pda/demonstracoes_contabeis/2024/1T2024.zip", ROOT + "2024/1T2024.zip"),
    ]


def test_discover_registry_files(spark, pages_dir):
    got = [tuple(r) for r in discovery.discover_registry_files(spark, pages_dir).collect()]
    assert got == [
        ("operadoras_ativas/", "Relatorio_cadop.csv", True, "relatorio_cadop_ativas.csv",
         "https://opendata.example/pda/operadoras_ativas/relatorio_cadop_ativas.csv"),
        ("operadoras_canceladas/", "Relatorio_cadop_canceladas.csv", False, None, None),
        ("operadoras_suspensas/", "Relatorio_cadop_suspensas.csv", False, None, None),
    ]


def test_discover_latest_ledger_archives(spark, pages_dir):
    got = [(r["pos"], r["year_dir"], r["href"], r["year"], r["quarter"])
           for r in discovery.discover_latest_ledger_archives(spark, pages_dir).collect()]
    assert got == [
        (1, "2025", ROOT + "2025/2T2025.ZIP", 2025, 2),
        (2, "2025", "1T2025.zip", 2025, 1),
        (3, "2024", "4T2024.zip", 2024, 4),
    ]

from saldo.operators.browse import search_directory
from saldo.operators.name_index import build_name_index, search_name_index, wanted_lists

DIRECTORY = "tax_id string, legal_name string, entity_id string, category string, state string"
NAMES = ["Saúde Total LTDA", "SAÚDE TOTAL", "Unimed S.A.", "unimed são", "aaab", "abab aba", None, "", "İstanbul", "x%_y", "𝒳 care"]


def directory(spark):
    rows = [(f"{i:02}.222/0001-{i}", name, str(i), "c", "SP") for i, name in enumerate(NAMES)]
    return spark.createDataFrame([*rows, (None, "ltda aaa", None, None, None), ("NAO", "ltda aaa", "9", None, None)], DIRECTORY)


def test_equals_single_searches(spark, tmp_path):
    entries, path = directory(spark), str(tmp_path / "index")
    build_name_index(entries, path)
    terms = ["saúde", "SAÚDE", "ltda", "a", "ab", "aba", "aaa", "s.a", "0001", "/0001-1", "%", "𝒳", "i̇s", "nothing", "total ltda", "ltda"]
    got = {}
    for row in search_name_index(spark, path, terms).orderBy("term", "position").collect():
        got.setdefault(row.term, []).append(tuple(row)[1:])
    for term in set(terms):
        want = search_directory(entries, term).orderBy("legal_name", "tax_id").collect()
        order = sorted(want, key=lambda r: (r.legal_name is None, r.legal_name, r.tax_id is None, r.tax_id))
        assert got.get(term, []) == [(i, *r) for i, r in enumerate(order, 1)], term


def test_reads_only_the_lists_it_needs(spark, tmp_path, capsys):
    build_name_index(directory(spark), str(tmp_path / "index"))
    lists = wanted_lists(spark, str(tmp_path / "index"), ["ltda"])
    lists.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [bucket" in plan.replace("isnotnull(bucket#", "bucket") or "PartitionFilters: [bucket#" in plan
    assert "PushedFilters: [" in plan and "In(run, [" in plan
    assert {r.run for r in lists.select("run").collect()} == {"ltd", "tda"}

import random

import pytest

from saldo.llm.source_mixing import document_sizes, mix_sources, source_targets, take_documents, words_taken
from saldo.session import materialize


def made_up_documents(seed=1):
    """Invented documents of sources that differ a hundredfold, with odd rows."""
    rng = random.Random(seed)
    sources = ["a"] * 300 + ["b"] * 900 + ["Z"] * 60 + ["é"] * 500 + [None] * 40 + ["", "tiny"]
    rows = [(i, " ".join(["w"] * rng.choice([5, 50, 200, 1500])), s, "x") for i, s in enumerate(sources)]
    return rows + [(5000, None, "a", "x"), (5001, " \n", "b", "x"), (5002, "w w", "none here", "x"), (7, "w w w", "a", "x"), (7, "w w w", "a", "x")]


def expected_targets(sizes):
    """Sharing out and capping in turns, as a bookkeeper would."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, rest, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = 2.0 * sizes[s]
            rest -= target[s]
        free -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), "doc_id long, text string, source string, block string")


def test_sources_come_near_their_targets(docs):
    rows = made_up_documents()
    sizes, source_of = {}, {}
    for i, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
        source_of[i] = source
    want, got = expected_targets(sizes), words_taken(docs).collect()
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 2 * r.size
    for source in sizes:
        assert taken[source] == pytest.approx(want[source], rel=0.02, abs=5)
    assert sorted(map(tuple, got)) == sorted(map(tuple, words_taken(docs.repartition(7)).collect()))


def test_any_stretch_of_the_mix_has_the_right_shares(docs):
    sizes = document_sizes(docs).cache()
    sources = source_targets(sizes).cache()
    total = sources.agg({"target": "sum"}).first()[0]
    share = {r.sid: r.target / total for r in sources.collect()}
    mixed = [(r.slot, r.sid, r.words) for r in mix_sources(sizes, sources).collect()]
    last = max(slot for slot, _, _ in mixed)
    for k in range(4):
        part = [(sid, words) for slot, sid, words in mixed if k * last / 4 <= slot < (k + 1) * last / 4]
        for sid, expected in share.items():
            assert sum(w for s, w in part if s == sid) / sum(w for _, w in part) == pytest.approx(expected, abs=0.03)


def test_documents_of_the_mix(docs):
    mixed = take_documents(docs)
    assert mixed.columns == [*docs.columns, "words_taken"]
    assert {5000, 5001}.isdisjoint(r.doc_id for r in mixed.collect())


def test_no_single_query_holds_the_whole_mix(docs, tmp_path, capsys):
    """Every shuffle makes the driver plan the rest of its query again."""
    docs.write.parquet(str(tmp_path / "docs"))
    stored = docs.sparkSession.read.parquet(str(tmp_path / "docs"))
    sizes = materialize(document_sizes(stored))
    for query in (take_documents(stored, stored=True), words_taken(stored), mix_sources(sizes, materialize(source_targets(sizes)))):
        query.explain()
        assert capsys.readouterr().out.count("Exchange ") <= 8


def test_empty_table(docs):
    assert words_taken(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    rows = [(None, "w " * 40, "a"), (None, "v " * 30, "a"), (1, "u " * 20, "a"), (1, "u " * 20, "a"), (1, "t " * 10, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = words_taken(docs).collect()
    assert sorted(r.size for r in got) == [10, 20, 20, 30, 40]
    assert sum(r.taken for r in got) == 180 and all(r.size <= r.taken <= 2 * r.size for r in got)
    mixed = take_documents(docs).collect()
    assert len(mixed) == 5 and sum(r.words_taken for r in mixed) == 180

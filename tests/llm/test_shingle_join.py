import random

import numpy as np
import pytest

from saldo.llm.shingle_join import CountTree, jaccard_components, keep_one


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent):
    sets = {d: shingles(t, size) for d, t in rows}
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def made_up_texts(seed):
    """Invented texts: chains of edited copies, a shared passage, short and empty texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \n ", "one", "One", "one two", "one two three four", "ONE two three four", "a b c d e f g h i", "a b c d e f g h j"]
    for size in (9, 14, 30, 60, 150, 400, 1500):
        for _ in range(4):
            text = rng.choices(words, k=size) + (passage if rng.random() < 0.6 else [])
            for _ in range(rng.randint(1, 12)):
                texts.append(" ".join(text))
                text = list(text)
                for _ in range(rng.randint(0, max(1, size // 60))):
                    text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rows = made_up_texts(size)
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)
    assert len(got) == len(rows)


def test_tree_finds_every_similar_set():
    rng = np.random.default_rng(1)
    counts = rng.poisson(6, (500, 32)).astype(np.int32)
    counts[250:] = np.maximum(0, counts[:250] + rng.integers(-1, 2, (250, 32)))
    sizes = counts.sum(axis=1)
    query, found = CountTree(sizes, counts, 85).search(sizes[:50], counts[:50])
    bound = np.minimum(counts[:50, None], counts[None]).sum(axis=2)
    want = np.argwhere(185 * bound >= 85 * (sizes[:50, None] + sizes[None]))
    assert sorted(zip(query.tolist(), found.tolist())) == sorted(map(tuple, want.tolist()))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "x"), (1, text + " more", "y"), (2, "other words here", None), (4, None, "z"), (5, "", "z")]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string, root string"))
    assert kept.columns == ["doc_id", "text", "root"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, "all alone in this table"), (None, text), (7, text), (7, text), (7, "same id but other words"), (None, None)]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[0], rows[2], rows[4], rows[5]], key=repr)


def test_components_of_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(9, text), (None, text + " more"), (7, "same id but other words"), (7, text), (None, "alone"), (7, None), (None, text)]
    for order in (rows, rows[::-1]):
        found = jaccard_components(spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert sorted(map(tuple, found), key=repr) == sorted(
            [(9, 46, 7), (None, 47, 7), (7, 1, 7), (7, 46, 7), (None, 1, None), (7, 0, 7), (None, 46, 7)], key=repr
        )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key string")
    assert jaccard_components(docs).count() == 0

import itertools
import os
import random

import numpy as np

from saldo.llm.language_id import best_path, cross_label, label, learn


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 3, 4, 9])
    scores = rng.normal(0, 3, (9, 3)).astype(np.float32)
    path = best_path(scores, bounds, 2.0)
    for a, b in itertools.pairwise(bounds):
        def value(labels):
            return sum(scores[a + i, x] for i, x in enumerate(labels)) - 2.0 * sum(x != y for x, y in itertools.pairwise(labels))
        best = max(map(value, itertools.product(range(3), repeat=b - a)))
        assert abs(value(path[a:b]) - best) < 1e-4


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = cross_label(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, every = found.where("lang = lang_pred").count(), found.count()
    assert every > 200 and right >= 0.98 * every


def made_up_texts():
    """Invented languages: two in Latin letters, one in Cyrillic."""
    rng = random.Random(1)
    letters = {"aa": ("bdg", "ao"), "ii": ("lmn", "ie"), "ru": ("бвг", "аи")}
    def text(lang, n):
        return " ".join("".join(rng.choice(letters[lang][i % 2]) for i in range(rng.randint(2, 6))) for _ in range(n))
    return text


def test_stretches_of_mixed_texts(spark):
    text = made_up_texts()
    labelled = spark.createDataFrame([(text(lang, 50), lang) for lang in ("aa", "ii", "ru") for _ in range(20)], "text string, lang string")
    model = learn(labelled)
    texts = [None, "", "12 34 |", "…", text("aa", 30) + "\n" + text("ru", 20) + " 77 " + text("ii", 5), text("ii", 4000), text("ru", 1)]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in label(docs, model).collect()}
    assert [got[i].lang_pred for i in range(len(texts))] == ["und"] * 4 + ["aa", "ii", "ru"]
    assert [s.lang for s in got[4].spans] == ["aa", "ru", "ii"] and [s.words for s in got[4].spans][0] == 30
    assert sum(s.words for s in got[4].spans) == 56 and 0 < got[4].score < 1 and got[5].score == 1
    assert {r.lang_pred for r in label(docs, learn(labelled.limit(0))).collect()} == {"und"}
    assert label(docs.limit(0), model).count() == 0


def test_more_than_255_languages():
    scores = np.zeros((6, 300), np.float32)
    scores[:3, 299], scores[3:, 43] = 5, 5
    assert best_path(scores, np.array([0, 6]), 1.0).tolist() == [299] * 3 + [43] * 3

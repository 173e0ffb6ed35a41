import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm.lm_scoring import CLASSES, END, ROW_BITS, features, score, softmax


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def check_base(rows, texts, held):
    """Counts and plain word frequencies against a direct computation."""
    seen = Counter(t for i, text in texts for t in tokens(text) if not held(i))
    n, v = sum(seen.values()), len(seen)
    assert len(rows) == len(texts)
    left = sorted(texts, key=repr)
    got = sorted(rows, key=lambda r: repr((r.doc_id, dict(texts)[r.doc_id])))
    for r, (i, text) in zip(got, left):
        own = tokens(text)
        assert (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i, held(i), len(own), sum(seen[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in own))
        assert r.score < 0


def test_held_out_texts_are_more_likely_than_by_word_frequency(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = score(docs, F.col("doc_id") % 5 == 2).collect()
    check_base(rows, [(r.doc_id, r.text) for r in docs.collect()], lambda i: i % 5 == 2)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "É é A a"), (4, "new words\n"), (5, "a " * 50_000), (6, "a b"), (6, "a b")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, word int")
    check_base(score(docs, F.col("doc_id") == 4).collect(), texts, lambda i: i == 4)
    check_base(score(docs, F.lit(True)).collect(), texts, lambda i: True)
    assert score(docs.limit(0), F.lit(True)).count() == 0


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 1, (1 << ROW_BITS, CLASSES)).astype(np.float32)
    tokens = rng.integers(0, 1 << 63, 50, dtype=np.uint64)
    tokens[[19, 20, 49]] = END
    rows = features(tokens, np.array([20, 1, 29]))
    assert np.allclose(softmax(weights, rows).sum(axis=1), 1, atol=1e-5)
    assert (features(tokens[20:], np.array([1, 29])) == rows[:, 20:]).all()

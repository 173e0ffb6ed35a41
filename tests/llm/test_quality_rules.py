import random
import re
from collections import Counter

import numpy as np

from saldo.llm.quality_rules import BULK, BULK_FACTOR, LEAST_SPREAD, SIZE, STEPS, blended, estimates, judge, keep_good

SCHEMA = "doc_id long, text string, lang string, source string, bulk string"


def counts(text):
    """Counts of one text by plain definitions."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    covered = {at + k for at, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines), len(lines) - len(set(lines)), len(covered),
    )


def made_up_documents():
    """Invented prose from one word list, with odd and damaged texts among it."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 9))) for _ in range(2000)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 400))) for _ in range(400)]
    odd = [None, "", "\n \n", "a", "a a a a", "x\ny\nx\n\n\nx ", "é ü b | c", "same line\n" * 40, "w" * 200_000, "a b c " * 30]
    damaged = [re.sub(" ", "&&& ", text) for text in prose[:12]]
    return prose, odd, damaged


def test_counts_and_verdicts(spark):
    prose, odd, damaged = made_up_documents()
    texts = prose + odd + damaged
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == counts(text), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(got[i].kept for i in range(len(prose)))
    assert not any(got[i].kept for i in range(len(prose), len(texts)))


def test_rejected_documents_go(spark):
    prose, odd, _ = made_up_documents()
    rows = [(i, t, "en", "s", "x") for i, t in enumerate(prose[:20] + odd)]
    kept = keep_good(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "source", "bulk"]
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_rows_with_null_or_repeated_ids_are_judged_by_themselves(spark):
    prose, _, damaged = made_up_documents()
    rows = [(None, t, "en", "s", "x") for t in prose[:150]] + [(7, prose[150], "en", "s", "x"), (7, damaged[0], "en", "s", "x"), (None, damaged[1], "en", "s", "x")]
    got = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_symbols > 0, r.kept) for r in got) == [(0, False, True)] * 150 + [(0, True, False), (7, False, True), (7, True, False)]


def test_estimate_equals_plain_concentration_steps(spark):
    """Invented vectors: a tight bulk and a far cluster that must not widen the estimate."""
    rng = np.random.default_rng(8)
    x = np.concatenate((rng.normal(0, (0.5, 0.3, 1, 0.7), (900, SIZE)), rng.normal(9, 0.2, (100, SIZE))))
    center, spread = np.median(x, axis=0), np.zeros((SIZE, SIZE))
    for _ in range(STEPS):
        d = np.einsum("ni,ij,nj->n", x - center, np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD))), x - center)
        near = x[d <= np.quantile(d, BULK)]
        center, spread = near.mean(axis=0), np.cov(near.T, bias=True) * BULK_FACTOR
    row = estimates(spark.createDataFrame([("a", v.tolist()) for v in x], "bulk string, x array<double>")).first()
    assert np.allclose(row.center, center, atol=0.02) and np.allclose(np.reshape(row.covariance, (SIZE, SIZE)), spread, atol=0.02)


def test_a_source_gains_weight_without_a_jump(spark):
    """Invented estimates of a source that differs from its language."""
    flat = np.eye(SIZE).ravel().tolist()
    found = spark.createDataFrame([("s", [1.0] * SIZE, flat), ("all", [0.0] * SIZE, flat)], "bulk string, center array<double>, covariance array<double>")
    centers = [
        blended(spark.createDataFrame([("s", "all", n)], "own string, whole string, n long"), found).first().center[0] for n in (1, 99, 100, 101, 10**7)
    ]
    assert centers == sorted(centers) and centers[0] < 0.01 and centers[2] == 0.5 and centers[3] - centers[1] < 0.01 and centers[4] > 0.99


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0

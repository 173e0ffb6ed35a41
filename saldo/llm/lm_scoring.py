"""Scores texts with a hashed maximum-entropy language model trained on the corpus.

A token's probability is that of its class in its context times its share of the class. The
class comes from a softmax over hashed context features: the last word, the last two, and
the word before last alone. Frequent words are classes of their own; others fall into
classes by their last two bytes. Weights are trained by gradient steps on every part of the
corpus at once, and the results are averaged between rounds.

Texts become token numbers once, packed in chunks of a few million tokens with the chunk's
vocabulary. So word counts travel per chunk and word instead of per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.words import LOWER, hashes, mix, slices, spans
from saldo.session import materialize

END = np.uint64(0x5851F42D4C957F2D)  # the token that ends every text
CHUNK_TOKENS = 2_000_000
FREQUENT, SHAPES = 15, 17
CLASSES = FREQUENT + SHAPES
ROW_BITS = 14  # rows of the weight table that features hash to
BATCH = 4096
BLOCK_TOKENS = 200_000  # tokens whose features are held at once
RATE, CALM = 0.7, 4.0  # step size, and how many sightings of a feature halve its noise
ROUNDS = 2
PACKED = "chunk long, doc_ids array<long>, held array<boolean>, sizes array<long>, tokens binary, words binary, shapes binary, seen binary"


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next: mostly zeros at the end,
    which compress to nothing.
    """
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def pack(docs: DataFrame) -> DataFrame:
    """Rows of PACKED from ``doc_id``, ``text`` and ``held``.

    ``tokens`` number the ``words`` (hashes, ascending) of the chunk, ``shapes`` hold their
    last two bytes, ``seen`` their counts in texts that are not held out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        written = 0

        def flush() -> pa.RecordBatch:
            nonlocal written
            ids, held, sizes, tokens, shapes = (np.concatenate(column) for column in zip(*parts, strict=True))
            parts.clear()
            words, first, numbers = np.unique(tokens, return_index=True, return_inverse=True)
            seen = np.bincount(numbers, weights=np.repeat(~held, sizes), minlength=len(words)).astype(np.int32)
            chunk = (TaskContext.get().partitionId() << 32) + written
            written += 1
            row = [chunk, ids.tolist(), held.tolist(), sizes.tolist(), planes(numbers), words.tobytes(), shapes[first].tobytes(), planes(seen)]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], [f.split()[0] for f in PACKED.split(", ")])

        for batch in batches:
            ids = np.array(batch.column("doc_id").to_pylist(), object)
            held = np.array(batch.column("held").to_pylist(), bool)
            for texts in slices(batch.column("text")):
                data, found = LOWER[texts.data], spans(texts)
                n = len(found.bounds) - 1
                ends = found.bounds[1:]
                previous = np.where(found.ends - found.starts > 1, data[found.ends - 2], 0) if len(data) else found.ends
                shapes = data[found.ends - 1].astype(np.uint16) * np.uint16(256) + previous.astype(np.uint16) if len(data) else found.ends
                tokens = np.insert(hashes(data, found.starts, found.ends), ends, END)
                own = slice(texts.first, texts.first + n)
                parts.append((ids[own], held[own], np.diff(found.bounds) + 1, tokens, np.insert(shapes.astype(np.uint16), ends, 0)))
                if sum(len(p[3]) for p in parts) >= CHUNK_TOKENS:
                    yield flush()
        if parts:
            yield flush()

    return docs.select("doc_id", "text", "held").mapInArrow(scan, PACKED)


def word_rows(packed: DataFrame) -> DataFrame:
    """``(chunk, word, shape, n)``: the vocabulary of every chunk."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, shapes, seen in zip(*(batch.column(c).to_pylist() for c in ("chunk", "words", "shapes", "seen")), strict=True):
                words = np.frombuffer(words, np.int64)
                columns = [np.full(len(words), chunk), words, np.frombuffer(shapes, np.uint16).astype(np.int32), from_planes(seen).astype(np.int64)]
                for at in range(0, len(words), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000]) for c in columns], ["chunk", "word", "shape", "n"])

    return packed.select("chunk", "words", "shapes", "seen").mapInArrow(scan, "chunk long, word long, shape int, n long")


class Classes(NamedTuple):
    """Hashes of the frequent words, each a class of its own, in ascending order."""

    frequent: np.ndarray

    def of(self, words: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.frequent, words)
        own = self.frequent[np.minimum(place, len(self.frequent) - 1)] == words if len(self.frequent) else np.zeros(len(words), bool)
        by_shape = FREQUENT + (mix(shapes.astype(np.uint64) + np.uint64(1)) % np.uint64(SHAPES)).astype(np.int64)
        return np.where(own, place, by_shape)


def features(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of the weight table for the context of every token; texts begin after END."""
    last = np.concatenate(([END], tokens[:-1]))
    before = np.concatenate(([END], last[:-1]))
    before[np.cumsum(sizes) - sizes] = END
    down = np.uint64(64 - ROW_BITS)
    return np.stack(
        [
            np.zeros(len(tokens), np.int64),
            (mix(last * np.uint64(3)) >> down).astype(np.int64),
            (mix(before * np.uint64(5)) >> down).astype(np.int64),
            (mix(last * np.uint64(7) + before * np.uint64(11)) >> down).astype(np.int64),
        ]
    )


def softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights[rows].sum(axis=0)
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def descend(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on the log-loss of a batch, in place."""
    slope = softmax(weights, rows)
    slope[np.arange(len(classes)), classes] -= 1
    for own in rows:
        order = np.argsort(own, kind="stable")
        starts = np.flatnonzero(np.diff(own[order], prepend=-1))
        n = np.diff(np.append(starts, len(own)))[:, None]
        weights[own[order][starts]] -= (RATE / len(rows) / (n + CALM)).astype(np.float32) * np.add.reduceat(slope[order], starts)


def unpack(row: dict) -> tuple[np.ndarray, ...]:
    """Document sizes, token numbers, words and shapes of a packed chunk."""
    words, shapes = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["shapes"], np.uint16)
    return np.array(row["sizes"], np.int64), from_planes(row["tokens"]), words, shapes


def blocks(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Runs of whole documents with about BLOCK_TOKENS tokens: their documents and tokens."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        start = int(ends[first] - sizes[first])
        last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_TOKENS, "right")))
        yield slice(first, last), slice(start, int(ends[last - 1]))
        first = last


def train(packed: DataFrame, classes: Classes, prior: np.ndarray) -> np.ndarray:
    """Class weights from all texts that are not held out, in ROUNDS rounds over different
    chunks, starting at the classes' frequencies ``prior``. Every task descends from the shared weights; their results are averaged by tokens.
    """
    context = packed.sparkSession.sparkContext
    weights = np.zeros((1 << ROW_BITS, CLASSES), np.float32)
    weights[0] = np.log(prior / prior.sum())
    for turn in range(ROUNDS):
        shared = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, n = shared.value.copy(), 0
            for batch in batches:
                for row in batch.to_pylist():
                    sizes, tokens, words, shapes = unpack(row)
                    held, kinds = np.array(row["held"], bool), classes.of(words, shapes)
                    for texts, at in blocks(sizes):
                        target, rows = kinds[tokens[at]], features(words[tokens[at]], sizes[texts])
                        known = np.flatnonzero(np.repeat(~held[texts], sizes[texts]))
                        for first in range(0, len(known), BATCH):
                            part = known[first : first + BATCH]
                            descend(own, rows[:, part], target[part])
                        n += len(known)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([(own * np.float32(n)).tobytes()])], ["n", "weights"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(weights.size, np.float64), 0
            for batch in batches:
                for row in batch.to_pylist():
                    total, n = total + np.frombuffer(row["weights"], np.float32), n + row["n"]
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.astype(np.float32).tobytes()])], ["n", "weights"])

        schema = "n long, weights binary"
        chosen = packed.where(F.pmod(F.xxhash64("chunk"), F.lit(ROUNDS)) == turn).select("held", "sizes", "tokens", "words", "shapes")
        sums = chosen.mapInArrow(learn, schema).repartition(16).mapInArrow(add, schema).coalesce(1).mapInArrow(add, schema).collect()
        if sums:
            weights = np.frombuffer(sums[0]["weights"], np.float32).reshape(weights.shape) / np.float32(sums[0]["n"])
        shared.unpersist()
    return weights


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text under the model and under plain word frequencies.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. Both models learn from the texts that are
    not held out. Tokens are words, ASCII letters in lower case, and one end per text; all
    unseen words count as one more word, in the model as one more word per class. Null texts
    are empty. Other columns are ignored.
    """
    packed = materialize(pack(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held"))))
    rows = word_rows(packed)
    vocabulary = materialize(rows.groupBy("word").agg(F.sum("n").alias("c"), F.min("shape").alias("shape")).where("c > 0"))
    n, v = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    top = vocabulary.orderBy(F.desc("c"), "word").limit(FREQUENT).select("word", "c").toPandas()
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    classes = Classes(top["word"].to_numpy(np.int64).view(np.uint64)[order])
    by_shape = vocabulary.where(~F.col("word").isin(top["word"].tolist())).groupBy("shape").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).toPandas()
    shape_class = classes.of(np.zeros(len(by_shape), np.uint64), by_shape["shape"].to_numpy(np.uint16))
    in_class = np.bincount(shape_class, weights=by_shape["c"] + by_shape["v"], minlength=CLASSES) + 1
    prior = in_class.copy()
    prior[: len(top)] += top["c"].to_numpy(np.int64)[order]
    weights = docs.sparkSession.sparkContext.broadcast(train(packed, classes, prior))

    def evaluate(chunk: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in chunk.to_dict("records"):
            sizes, tokens, words, shapes = unpack(row)
            c = from_planes(row["seen"]).astype(float)
            c[np.searchsorted(words, counts["word"].to_numpy(np.int64).view(np.uint64))] = counts["c"]
            own = classes.of(words, shapes)
            share = np.where(own < FREQUENT, 0.0, np.log10((c + 1) / in_class[own]))
            base = np.log10((c + 1) / (n + v + 1))
            for texts, at in blocks(sizes):
                numbers = tokens[at]
                target, rows, value = own[numbers], features(words[numbers], sizes[texts]), share[numbers]
                for first in range(0, len(numbers), BATCH):
                    part = slice(first, first + BATCH)
                    likely = softmax(weights.value, rows[:, part])
                    value[part] += np.log10(np.maximum(likely[np.arange(len(likely)), target[part]], 1e-30))
                starts = np.cumsum(sizes[texts]) - sizes[texts]
                sums = [np.add.reduceat(a, starts) for a in ((c[numbers] > 0).astype(np.int64), base[numbers], value)]
                columns = (row["doc_ids"][texts], row["held"][texts], sizes[texts], *sums)
                found.append(pd.DataFrame(dict(zip(("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"), columns, strict=True))))
        return pd.concat(found).assign(train_tokens=n) if found else pd.DataFrame({})

    # A chunk knows the count of a word that occurs nowhere else.
    counted = rows.select("chunk", "word", "n").join(vocabulary.select("word", "c"), "word").where("c > n").drop("n")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return packed.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInPandas(evaluate, schema)

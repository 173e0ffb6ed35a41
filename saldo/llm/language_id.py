"""Names the language of texts, and of every stretch of a mixed-language text.

A word's script leaves only the languages written in it. Each of them scores the word by
its letter trigrams, and the Viterbi algorithm finds the best language per word for a whole
text, where every change of language costs a penalty. Scores are learned from labelled
texts as trigram counts, summed by Spark; the model holds one number per trigram bucket and
language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.words import LOWER, SPACE, Spans, Texts, slices, spans, totals

BUCKET_BITS = 15
SWITCH_PENALTY = 12.0  # in natural-log units, about the evidence of one or two words
LEAST_SCRIPT_SHARE = 0.01
UNKNOWN = "und"

# First code points of Unicode ranges and their scripts; what lies between is "other".
SCRIPTS = ("latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "georgian", "hangul", "kana", "han", "other")
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0780, "other"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
STARTS = np.array([start for start, _ in SCRIPT_STARTS])
SCRIPT_OF = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
LETTER = ASCII_LETTER | (np.arange(256) >= 0xC3)  # first bytes of letters


def trigrams(data: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams inside words, with a blank on either side of a word, and
    where each word's begin.
    """
    data = LOWER[data].astype(np.uint32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    before[words.starts] = after[words.ends - 1] = 32
    inside = ~SPACE[data.astype(np.uint8)]
    codes = ((before << np.uint32(16)) | (data << np.uint32(8)) | after)[inside] * np.uint32(0x9E3779B1)
    starts = np.concatenate(([0], np.cumsum(words.ends - words.starts)))[:-1]
    return (codes >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), starts


def scripts(data: np.ndarray, words: Spans) -> np.ndarray:
    """The script of each word, taken from its last letter beyond the Latin ranges."""
    found = np.zeros(len(words.starts), np.int64)
    at = np.flatnonzero((data >= 0xCD) & (data < 0xF0))
    if len(at):
        padded = np.concatenate((data, [0, 0])).astype(np.int64)
        short = ((padded[at] & 0x1F) << 6) | (padded[at + 1] & 0x3F)
        long = ((padded[at] & 0x0F) << 12) | ((padded[at + 1] & 0x3F) << 6) | (padded[at + 2] & 0x3F)
        points = np.where(data[at] < 0xE0, short, long)
        found[np.searchsorted(words.starts, at, "right") - 1] = SCRIPT_OF[np.searchsorted(STARTS, points, "right") - 1]
    return found


class Model:
    """Log-likelihoods of trigram buckets per language, and the languages of each script."""

    def __init__(self, langs: list[str], counts: np.ndarray, in_script: np.ndarray):
        self.langs = langs
        smooth = counts + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
        used = in_script >= LEAST_SCRIPT_SHARE * in_script.sum(axis=1, keepdims=True)
        used |= ~used.any(axis=0)  # a script that no language was seen in leaves all
        self.barred = np.where(used, 0, -1e4).astype(np.float32)

    def word_scores(self, texts: Texts, words: Spans) -> np.ndarray:
        """One row per word, one column per language; words without letters score 0."""
        codes, starts = trigrams(texts.data, words)
        lettered = totals(LETTER[texts.data], np.append(words.starts, len(texts.data))) > 0
        if not len(starts):
            return np.empty((0, len(self.langs)), np.float32)
        found = np.stack([np.add.reduceat(own[codes], starts) for own in self.scores], axis=1)
        found += self.barred.T[scripts(texts.data, words)]
        found[~lettered] = 0
        return found


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, document by document.

    All documents advance together, the longest first, so a step is a few vector operations
    however many there are.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    open_at = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    n_langs = scores.shape[1]
    number = np.min_scalar_type(n_langs)
    best, own = np.zeros((len(order), n_langs), np.float32), np.arange(n_langs, dtype=number)
    came_from = np.empty(scores.shape, number)
    for step, count in enumerate(open_at.tolist()):
        at, now = starts[:count] + step, best[:count]
        top = now.argmax(axis=1).astype(number)
        switched = now.max(axis=1, keepdims=True) - penalty
        came_from[at] = np.where(now >= switched, own, top[:, None])
        best[:count] = np.maximum(now, switched) + scores[at]
        best[:count] -= best[:count].max(axis=1, keepdims=True)
    path, label = np.empty(len(scores), number), best.argmax(axis=1).astype(number)
    for step in range(len(open_at) - 1, -1, -1):
        count = open_at[step]
        at = starts[:count] + step
        path[at] = label[:count]
        label[:count] = came_from[at, label[:count]]
    return path


def learn(labelled: DataFrame) -> Model | None:
    """A model from ``text`` and ``lang``; None without any labelled text that has words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            for texts in slices(batch.column("text")):
                words = spans(texts)
                codes, starts = trigrams(texts.data, words)
                if not len(starts):
                    continue
                owner = np.searchsorted(words.bounds, np.arange(len(words.starts)), "right") - 1
                names, index = np.unique(lang[texts.first + owner].astype(str), return_inverse=True)
                script = np.bincount(index * len(SCRIPTS) + scripts(texts.data, words), minlength=len(names) * len(SCRIPTS))
                size = 1 << BUCKET_BITS
                found = np.bincount(np.repeat(index, np.diff(np.append(starts, len(codes)))) * size + codes, minlength=len(names) * size)
                for name, a, b in zip(names.tolist(), found.reshape(-1, size), script.reshape(-1, len(SCRIPTS)), strict=True):
                    sums[name] = sums.get(name, 0) + np.concatenate((a, b))
        for name, row in sums.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(row[at])], ["lang", "bucket", "n"])

    counted = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    if not len(table):
        return None
    langs, index = np.unique(table["lang"].to_numpy(str), return_inverse=True)
    sums = np.zeros((len(langs), (1 << BUCKET_BITS) + len(SCRIPTS)))
    sums[index, table["bucket"]] = table["n"]
    return Model(langs.tolist(), sums[:, : 1 << BUCKET_BITS], sums[:, 1 << BUCKET_BITS :])


def label(docs: DataFrame, model: Model | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` for every document.

    ``spans`` lists ``(first_word, words, lang)`` from start to end. ``lang_pred`` is the
    language of most words that have letters, ``score`` its share of them. Null texts and
    texts without letters are UNKNOWN with score 0, as is everything without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(texts: Texts) -> tuple[list, ...]:
        model, words = shared.value, spans(texts)
        n, n_langs = len(words.bounds) - 1, len(model.langs)
        found = model.word_scores(texts, words)
        path = best_path(found, words.bounds, penalty)
        owner = np.repeat(np.arange(n), np.diff(words.bounds))
        votes = np.bincount(owner * n_langs + path, weights=found.any(axis=1), minlength=n * n_langs).reshape(n, n_langs)
        sure = totals(ASCII_LETTER[texts.data], texts.bounds) > 0
        for i in np.flatnonzero(~sure & (votes.sum(axis=1) > 0)):
            part = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode(errors="replace")
            sure[i] = any(map(str.isalpha, part))
        names = np.array([*model.langs, UNKNOWN], object)
        langs = names[np.where(sure, votes.argmax(axis=1), n_langs)]
        scores = np.where(sure, votes.max(axis=1) / np.maximum(1, votes.sum(axis=1)), 0.0)
        change = np.flatnonzero(np.diff(path.astype(int), prepend=-1) != 0)
        begins = np.union1d(change, words.bounds[:-1][np.diff(words.bounds) > 0]).astype(np.int64)
        sizes = np.diff(np.append(begins, len(path)))
        offsets = np.searchsorted(begins, words.bounds)
        firsts = begins - words.bounds[np.searchsorted(words.bounds, begins, "right") - 1]
        return langs.tolist(), scores.tolist(), offsets, firsts, sizes, names[path[begins]].tolist()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("doc_id"), batch.column("text")
            for texts in slices(column, 16 << 20):
                n = len(texts.bounds) - 1
                if shared.value is None:
                    langs, scores, offsets, firsts, sizes, parts = [UNKNOWN] * n, [0.0] * n, np.zeros(n + 1, int), [], [], []
                else:
                    langs, scores, offsets, firsts, sizes, parts = describe(texts)
                rows = pa.StructArray.from_arrays(
                    [pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parts, pa.string())], ["first_word", "words", "lang"]
                )
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first, n), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    schema = "doc_id long, lang_pred string, score double, spans array<struct<first_word:long,words:long,lang:string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """True for documents that a model of the others may be tested on; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def cross_label(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """``label`` for every document, learned from those outside the held-out fold."""
    model = learn(docs.where(~held_out("doc_id", folds, fold) & F.col("lang").isNotNull()))
    return label(docs, model).select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "lang_pred", "score", "spans")

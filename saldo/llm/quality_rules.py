"""Document quality: plain limits plus robust multivariate outliers.

Every document gets counts over its whole text. Besides fixed limits, its transformed
statistics are compared with those of its own language and source: a minimum-covariance-
determinant estimate finds the tightest bulk of that group, and documents far from it by
Mahalanobis distance are rejected. Estimates come from repeated concentration steps. Each
step is one aggregation over the small table of statistics, so a source with a third of
all documents is never gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.words import SPACE, Texts, hashes, mix, slices, spans, totals, windows
from saldo.session import materialize, number_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[ord("\n")] = True


def repeats(values: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per value, whether it occurs again in its document, and whether it did before."""
    _, first, group, n = np.unique(
        mix(values + documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True
    )
    later = np.ones(len(values), bool)
    later[first] = False
    return n[group] > 1, later


def count_slice(texts: Texts) -> np.ndarray:
    """One row of COUNTS per document."""
    data, words = texts.data, spans(texts)
    n_words = np.diff(words.bounds)
    chars = totals(~SPACE[data] & ((data & 0xC0) != 0x80), texts.bounds)
    symbols = totals(SYMBOLS[data], texts.bounds)

    lines = spans(texts, NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_doc = np.repeat(np.arange(len(n_words)), np.diff(lines.bounds))
    _, earlier = repeats(hashes(data, lines.starts, lines.ends), line_doc)
    copied = totals(filled & earlier, lines.bounds)

    runs, at = windows(hashes(data, words.starts, words.ends), words.bounds, 3)
    again, _ = repeats(runs, np.searchsorted(words.bounds, at, "right"))
    covered = np.zeros(len(words.starts), bool)
    for shift in range(3):
        covered[at[again] + shift] = True
    return np.column_stack((n_words, chars, symbols, totals(filled, lines.bounds), copied, totals(covered, words.bounds)))


def text_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source)`` and COUNTS per document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_slice(texts) for texts in slices(batch.column("text"))]
            if rows:
                counts = [pa.array(column, pa.int64()) for column in np.concatenate(rows).T]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *counts], ["doc_id", "lang", "source", *COUNTS])

    kept = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return kept.mapInArrow(scan, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


# Shares are stretched by asin(sqrt(x)), which evens out their variance.
STATISTICS = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "asin(sqrt(least(1, n_symbols / word_chars)))",
    "copied_lines": "asin(sqrt(n_dup_lines / n_lines))",
    "repeated_words": "asin(sqrt(n_repeat_words / n_words))",
}
# The least spread assumed per statistic, as most documents have no symbol or repeat at all.
LEAST_SPREAD = (0.05, 0.05, 0.2, 0.2)
SIZE = len(STATISTICS)
BULK = 0.75  # share of a group that its estimate rests on
BULK_FACTOR = 1.485  # scales the covariance of that share to the whole, for four statistics
STEPS = 4
EVEN_SIZE = 100  # documents of a source whose own estimate weighs as much as its language's
MAX_DISTANCE = 28.5  # squared; a normal document exceeds it once in 100,000


def distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``inverse``."""
    x = [F.col("x")[i] - F.col("center")[i] for i in range(SIZE)]
    return sum(x[i] * x[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE))


def inverse(covariance: np.ndarray) -> list[np.ndarray]:
    """The inverse of each covariance matrix, with LEAST_SPREAD added to the variances."""
    return list(np.linalg.inv(covariance + np.diag(np.square(LEAST_SPREAD))).reshape(-1, SIZE * SIZE))


def matrices(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(-1, SIZE, SIZE)


def inverted(spreads: DataFrame) -> DataFrame:
    """Adds ``inverse`` to means and covariances, one small row per group."""

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(inverse=inverse(matrices(frame["covariance"])))

    return spreads.select("bulk", "center", "covariance").mapInPandas(
        invert, "bulk string, center array<double>, covariance array<double>, inverse array<double>"
    )


def estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per group: ``(bulk, center, covariance, inverse)``.

    ``vectors`` has the group's name ``bulk`` and the statistics ``x``. Starting at the
    medians, each step keeps the closest share BULK of a group and estimates anew from it,
    which never raises the determinant. Estimates and limits are stored, so Spark knows their
    size before it joins them and can leave the vectors where they are.
    """
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(SIZE)))
    zeros = F.array_repeat(F.lit(0.0), SIZE * SIZE)
    found = materialize(inverted(vectors.groupBy("bulk").agg(medians.alias("center")).withColumn("covariance", zeros)))
    for _ in range(STEPS):
        placed = vectors.join(found, "bulk").select("bulk", "x", distance().alias("d"))
        limits = materialize(placed.groupBy("bulk").agg(F.percentile_approx("d", BULK, 1000).alias("limit")))
        near = placed.join(limits, "bulk").where("d <= limit")
        x = [F.col("x")[i] for i in range(SIZE)]
        spread = near.groupBy("bulk").agg(
            F.array(*map(F.avg, x)).alias("center"), F.array(*(F.covar_pop(a, b) * BULK_FACTOR for a in x for b in x)).alias("covariance")
        )
        found = materialize(inverted(spread))
    return found


def blended(sources: DataFrame, found: DataFrame) -> DataFrame:
    """``(own, center, inverse)``: each source's estimate mixed with that of its language.

    ``sources`` has the names of both groups, ``own`` and ``whole``, and the source's number of
    documents ``n``. The more there are, the more its own estimate counts, without a jump.
    """

    def blend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, whole = (np.array(frame[c].tolist(), float).reshape(-1, SIZE) for c in ("center", "whole_center"))
            weight = (frame["n"] / (frame["n"] + EVEN_SIZE)).to_numpy()[:, None]
            gap, share = own - whole, weight[:, :, None]
            spread = share * matrices(frame["covariance"]) + (1 - share) * matrices(frame["whole_covariance"])
            spread += share * (1 - share) * gap[:, :, None] * gap[:, None, :]
            yield pd.DataFrame({"own": frame["own"], "center": list(whole + weight * gap), "inverse": inverse(spread)})

    of_lang = found.select(F.col("bulk").alias("whole"), F.col("center").alias("whole_center"), F.col("covariance").alias("whole_covariance"))
    both = sources.join(found.withColumnRenamed("bulk", "own"), "own").join(of_lang, "whole")
    columns = both.select("own", "n", "center", "covariance", "whole_center", "whole_covariance")
    return columns.mapInPandas(blend, "own string, center array<double>, inverse array<double>")


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document: ``doc_id``, COUNTS, ``base_failed``, ``distance``,
    ``kept``.

    A null text counts as empty and fails, as does any text under MIN_WORDS words or with
    more than MAX_REPEAT_PERCENT percent of its words in repeated three-word runs. Null
    languages and sources form groups of their own. Every row is judged by itself, also where
    its id is null or repeated. Other columns are ignored.
    """
    base = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    x = F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS.values())))
    own, whole = F.to_json(F.struct("lang", "source")), F.concat(F.lit("all "), F.to_json(F.struct("lang")))
    counts = text_counts(docs).withColumn("base_failed", base)
    counts = materialize(counts.select("doc_id", *COUNTS, "base_failed", x.alias("x"), own.alias("own"), whole.alias("whole")))

    passed = counts.where("not base_failed")
    found = estimates(materialize(passed.select(F.explode(F.array("own", "whole")).alias("bulk"), "x")))
    sources = passed.groupBy("own", "whole").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.join(materialize(blended(sources, found)), "own", "left").withColumn("distance", F.when(~F.col("base_failed"), distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return placed.select("doc_id", *COUNTS, "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"))


def keep_good(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    ``stored``: ``docs`` is a table as read from its files, which needs no second copy.
    """
    rows = number_rows(docs, stored)
    judged = judge(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source"))
    return rows.join(judged.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")

"""Spelling variants: words of a corpus that differ by one edit, grouped under their usual form.

Neighbours are found by dynamic programming over a sorted word list. Words with a common
prefix stand side by side there, so a row of the edit matrix computed for the prefix serves
all of them, and where a row exceeds one edit the whole range is skipped. Only three cells
of a row can stay within one edit. The matrix advances one letter at a time for all words
of a list at once.

One edit leaves the first or the second half of the shorter word untouched. Lists are
therefore kept per half, and reversed words make a list per second half, so the vocabulary
spreads over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.session import materialize

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TASK_WORDS = 20_000  # words whose lists one call scans
PAIRS = 1 << 18  # matrix rows kept at once
FAR = 2


def letter_runs(text: Column) -> Column:
    """Maximal runs of letters, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(runs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of the words in column ``word`` that are long and frequent enough."""
    counted = runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def word_lists(words: DataFrame, min_length: int) -> DataFrame:
    """Every word once per list it belongs to: ``(short, reversed, half, text, n)``.

    A list holds words of ``short`` and ``short + 1`` letters that begin with the same
    ``half``; in reversed lists the texts are spelled backwards.
    """
    placed = words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("short"))
    placed = placed.where(F.col("short") >= min_length)
    sides = F.array(
        F.struct(F.lit(False).alias("reversed"), F.expr("short div 2").cast("int").alias("half"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("reversed"), F.expr("short - short div 2").cast("int").alias("half"), F.reverse("word").alias("text")),
    )
    return placed.select("short", "n", F.explode(sides).alias("side")).select("short", "side.*", "n")


def borders(letters: np.ndarray, half: int) -> list[np.ndarray]:
    """For each depth from ``half`` on, the number of the prefix range each row lies in.

    Rows are sorted; a range ends where the common prefix of neighbours gets shorter than
    the depth.
    """
    same = np.logical_and.accumulate(letters[1:] == letters[:-1], axis=1)
    common = np.concatenate(([0], same.sum(axis=1)))
    return [np.cumsum(np.concatenate(([0], common[1:] < depth))) for depth in range(half, letters.shape[1] + 1)]


def neighbours(letters: np.ndarray, lengths: np.ndarray, short: int, half: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart whose first ``half`` letters agree, in portions.

    ``letters``: sorted rows of ``short + 1`` code points, 0 where a word has ended. The
    first row of a pair is a word of ``short`` letters; two such words come in both orders.
    """
    ranges = borders(letters, half)
    firsts = [np.flatnonzero(np.concatenate(([True], r[1:] != r[:-1]))) for r in ranges]
    asking = np.flatnonzero(lengths == short)
    # A portion of the list asks at a time, in proportion to the words that share its ranges.
    load = np.cumsum(np.bincount(ranges[0])[ranges[0][asking]].clip(max=PAIRS // 8))
    for portion in np.split(asking, np.searchsorted(load, np.arange(PAIRS, load[-1], PAIRS)) if len(load) else []):
        word, at = portion, ranges[0][portion]
        # Edits between the first depth letters of the list and depth - 1, depth, depth + 1 of the word.
        row = np.tile(np.array([1, 0, 1], np.int8), (len(word), 1))
        for depth in range(half, short + 1):
            step = depth - half
            if depth == short:
                first = firsts[step][at]
                near = (lengths[first] == short) & (row[:, 1] == 1)
                yield word[near], first[near]
            first = firsts[step][at]
            last = np.append(firsts[step], len(letters))[at + 1] - 1
            low, high = ranges[step + 1][first], ranges[step + 1][last]
            below = high - low + 1
            parent = np.repeat(np.arange(len(word)), below)
            at = np.arange(len(parent)) - np.repeat(np.cumsum(below) - below, below) + low[parent]
            word, old = word[parent], row[parent]
            letter = letters[firsts[step + 1][at], depth]
            before = old[:, 0] + (letters[word, depth - 1] != letter)
            left = np.minimum(before, old[:, 1] + 1)
            middle = np.minimum(np.minimum(old[:, 1] + (letters[word, depth] != letter), old[:, 2] + 1), left + 1)
            right = middle + 1
            if depth + 1 < short:
                right = np.minimum(right, old[:, 2] + (letters[word, depth + 1] != letter))
            row = np.column_stack((left, middle, right)).clip(max=FAR).astype(np.int8)
            stays = (row.min(axis=1) < FAR) & (letter > 0)
            word, at, row = word[stays], at[stays], row[stays]
        yield_at = firsts[-1][at]
        near = (lengths[yield_at] == short + 1) & (row[:, 0] == 1)
        yield word[near], yield_at[near]


def scan_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word of the lists: how many neighbours it has there, and the most frequent one."""
    found = [pd.DataFrame({"word": [], "other": [], "other_n": []})]
    for (short, backwards, half), part in rows.groupby(["short", "reversed", "half"]):
        texts = part["text"].to_numpy().astype(f"U{short + 1}")
        order = np.argsort(texts, kind="stable")
        texts, n = texts[order], part["n"].to_numpy()[order]
        letters = texts.view(np.uint32).reshape(len(texts), short + 1)
        lengths = np.where(letters[:, short] > 0, short + 1, short)
        words = np.array([t[::-1] for t in texts.tolist()], object) if backwards else texts.astype(object)
        for one, other in neighbours(letters, lengths, short, half):
            if backwards:  # pairs that also agree in the first half are found there
                ahead = np.arange(1, short - half + 1)
                new = (letters[one[:, None], lengths[one][:, None] - ahead] != letters[other[:, None], lengths[other][:, None] - ahead]).any(axis=1)
                one, other = one[new], other[new]
            longer = lengths[other] > short
            one, other = np.concatenate((one, other[longer])), np.concatenate((other, one[longer]))
            found.append(pd.DataFrame({"word": words[one], "other": words[other], "other_n": n[other]}))
    pairs = pd.concat(found).sort_values(["word", "other_n", "other"], ascending=[True, False, True])
    best = pairs.groupby("word", sort=False).agg(n_near=("other", "size"), form=("other", "first"), form_n=("other_n", "first"))
    return best.reset_index().astype({"n_near": "int64", "form_n": "int64"})


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``(word, n_near, form, form_n)``: the number of other words one edit away, and of
    them the most frequent one (of equals the first by code point).
    """
    lists = word_lists(words, min_length)
    tasks = max(12, 4 * words.count() // TASK_WORDS)
    key = F.xxhash64("short", "reversed", F.expr("left(text, half)"))
    found = (
        lists.withColumn("task", F.pmod(key, F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(lambda rows: scan_lists(rows), "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from ``word`` to ``form`` end.

    Every round doubles the steps taken. A form is more frequent than its word by a factor,
    so chains are short and never close.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(runs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``min_length``
    code points that occurs ``min_count`` times in column ``word`` of ``runs``.

    ``n_near`` counts the other words one inserted, deleted or replaced code point away.
    ``form`` is the most frequent of them, where it occurs at least ``times`` as often as
    the word, else null; ``root`` is the last word that forms lead to, or the word itself.
    Null words are left out; an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = materialize(count_words(runs, min_length, min_count))
    near = materialize(near_words(words, min_length))
    usual = F.col("form_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n"),
    )
    found = materialize(found)
    roots = follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def with_typing_errors(docs: DataFrame, every: int = 199) -> DataFrame:
    """The letter runs of all texts as ``word``, one in ``every`` with a letter missing.

    Which run loses which letter depends on a checksum of ``doc_id`` (null: empty) and the
    run, so reruns agree. Texts that are null have no runs; other columns are ignored.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(letter_runs(F.col("text"))).alias("run"))
    runs = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("sum"))
    at = F.expr("cast(sum % length(run) as int)")
    cut = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    return runs.select(F.when(F.col("sum") % every == 0, cut).otherwise(F.col("run")).alias("word"))

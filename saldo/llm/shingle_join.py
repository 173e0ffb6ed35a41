"""Near-duplicate documents: an exact Jaccard join on word shingles.

The method indexes count vectors. Shingle hashes fall into groups; the number of shingles
per group is a point, and two sets share at most the sum of the coordinate-wise minima of
their points. An R-tree over such points finds the sets that can still reach the
threshold, and only those are compared shingle by shingle.

Trees are built per block of documents that can be similar at all. Two sets at the
threshold differ in few shingles, so when their shingles are dealt into enough ranges of
the hash space, some range has the same content in both. A hash of each range's content is
therefore a key that similar sets share (a pair at the threshold shares none with a
probability below one in a billion), while a passage that many documents quote rarely
fills a range alone.

Only links that can join two components are looked for: documents are first compared with
one hub per key, and then only with documents of other components. So a group of copies
costs a row per copy and key, not a pair for every two copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.words import LOWER, hashes, mix, slices, spans, windows
from saldo.operators.graph import contract
from saldo.session import materialize, number_rows

GROUP_BITS = 7  # 128 coordinates of a count vector
GROUPS = 1 << GROUP_BITS
FANOUT = 16
PAIRS = 1 << 14  # pairs whose bounds are computed at once
BLOCK_ROWS = 1000  # members of a component, or queries, that meet in one comparison
TASK_ROWS = 4000
SPREAD = 16  # tasks that may share the copies of one text
UNTOUCHED = 24  # ranges that two similar sets are expected to share


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every document its sorted distinct shingles: runs of ``size`` words, or all
    words of a shorter document as one run.
    """
    for texts in slices(column):
        words = spans(texts)
        values = hashes(LOWER[texts.data], words.starts, words.ends)
        runs, at = windows(values, words.bounds, size)
        bounds = np.searchsorted(at, words.bounds)
        for i in range(len(words.bounds) - 1):
            found = runs[bounds[i] : bounds[i + 1]]
            if not len(found):
                short = values[words.bounds[i] : words.bounds[i + 1]]
                found = windows(short, np.array([0, len(short)]), len(short))[0] if len(short) else short
            yield texts.first + i, np.unique(found)


def most_different(size: int, percent: int) -> int:
    """Shingles in which two similar sets can differ when the larger one has ``size``."""
    return 2 * size * (100 - percent) // (100 + percent)


def range_bits(size: int, percent: int) -> int:
    """Into how many ranges (as a power of two) sets up to this size are dealt, so that
    some range stays untouched by any allowed difference.
    """
    different, bits = most_different(size, percent), 5
    while different > 8 and (1 << bits) * exp(-different / (1 << bits)) < UNTOUCHED:
        bits += 1
    return bits


def range_count(size: int, percent: int, bits: int) -> int:
    """How many of ``1 << bits`` ranges are enough to leave UNTOUCHED ones as they are."""
    different = most_different(size, percent)
    return min(1 << bits, ceil(UNTOUCHED * exp(different / (1 << bits)))) if different > 8 else 1 << bits


def range_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's ranges, also on the scale of the largest similar set."""
    largest = len(found) * 100 // percent
    if not most_different(largest, percent):
        return np.empty(0, np.uint64)  # only equal sets are similar
    keys, mixed = [], mix(found)
    for bits in range(range_bits(len(found), percent), range_bits(largest, percent) + 1):
        at = found >> np.uint64(64 - bits)
        at = at[: np.searchsorted(at, np.uint64(range_count(largest, percent, bits)))]
        if not len(at):
            continue
        starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        keys.append(mix(np.add.reduceat(mixed[: len(at)], starts) + at[starts] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(bits)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def set_number(found: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the whole set, 0 for the empty one."""
    return mix(np.add.reduce(mix(found), keepdims=True) + np.uint64(len(found))) if len(found) else np.zeros(1, np.uint64)


def summarise(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``(row, n_shingles, set_id, keys)`` for every ``(row, text)``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for _, found in shingle_sets(batch.column("text"), words):
                sizes.append(len(found))
                ids.append(set_number(found))
                keys.append(range_keys(found, percent))
            if sizes:
                offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.concatenate(ids).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys).view(np.int64))),
                    ],
                    ["row", "n_shingles", "set_id", "keys"],
                )

    return rows.mapInArrow(scan, "row long, n_shingles long, set_id long, keys array<long>")


def pick(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose number is in ``chosen``.

    Numbers are dense, so one bit each tells the chosen ones. Spark can send these bits to
    every task up to tens of millions of rows, and texts need no shuffle to be picked.
    """
    marks = chosen.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("bits"))
    at = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(materialize(marks), "bucket")
    return marked.where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(*rows.columns)


def stored_sets(rows: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``(set_id, n, counts, shingles)`` of the texts whose ``row`` is chosen."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (set_number(found).view(np.int64)[0], len(found), np.bincount((found >> np.uint64(64 - GROUP_BITS)).astype(np.int64), minlength=GROUPS).astype(np.int32).tobytes(), found.tobytes())
                for _, found in shingle_sets(batch.column("text"), words)
            ]
            if rows:
                ids, sizes, counts, shingles = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary()), pa.array(shingles, pa.binary())],
                    ["set_id", "n", "counts", "shingles"],
                )

    return pick(rows, chosen).select("text").mapInArrow(scan, "set_id long, n long, counts binary, shingles binary")


class CountTree:
    """R-tree over count vectors. A node keeps the largest count per group and the
    smallest set size below it, which bound the overlap with any of its sets.
    """

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((*counts.T[::-1], sizes))
        self.levels = [(sizes[self.order], counts[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, indexed set) whose bound on the overlap allows similarity."""
        query, node = (a.ravel() for a in np.indices((len(sizes), len(self.levels[-1][0]))))
        for depth in range(len(self.levels) - 1, -1, -1):
            low, high = self.levels[depth]
            bound = np.concatenate(
                [np.minimum(counts[query[i : i + PAIRS]], high[node[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(query), PAIRS)]
                or [np.empty(0, np.int64)]
            )
            fits = (100 + self.percent) * bound >= self.percent * (sizes[query] + low[node])
            query, node = query[fits], node[fits]
            if depth:
                below = node[:, None] * FANOUT + np.arange(FANOUT)
                query, node = np.repeat(query, FANOUT), below.ravel()
                there = node < len(self.levels[depth - 1][0])
                query, node = query[there], node[there]
        return query, self.order[node]


def vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int32).reshape(-1, GROUPS)


def parts(rows: pd.DataFrame, *keys: str) -> Iterator[pd.DataFrame]:
    """The rows of each value of ``keys``, one after another."""
    if len(rows):
        rows = rows.sort_values(list(keys), ignore_index=True)
        same = (rows[list(keys)] == rows[list(keys)].shift()).all(axis=1)
        starts = np.flatnonzero(~same)
        for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
            yield rows.iloc[a:b]


def blocks(count: str) -> Column:
    return F.ceil(F.col(count) / BLOCK_ROWS).cast("int")


def tasks(rows: DataFrame, *keys: str) -> Column:
    """Deals groups out to tasks of about TASK_ROWS rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(12, rows.count() // TASK_ROWS)))


def verify(candidates: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact links ``(src, dst)`` between each query set and the component it may join.

    ``candidates``: ``(query, target)``; ``members``: ``(target, member)``. For each query
    and block of members one link at most is returned; it joins the components as well as
    all would. Both sides are cut into blocks, so a large component or a hub with many
    queries is spread over many tasks.
    """
    queries = candidates.groupBy("target").agg(F.count(F.lit(1)).alias("n_queries"))
    sizes = members.join(queries, "target").groupBy("target").agg(F.count(F.lit(1)).alias("n_members"), F.first("n_queries").alias("n_queries"))
    sizes = materialize(sizes.select("target", blocks("n_members").alias("mb"), blocks("n_queries").alias("qb")))
    left = (
        candidates.join(sizes, "target")
        .withColumn("q", F.pmod(F.xxhash64("query"), F.col("qb")))
        .withColumn("m", F.explode(F.sequence(F.lit(0), F.col("mb") - 1)))
        .select("target", F.col("q").cast("int").alias("q"), "m", F.col("query").alias("set_id"), F.lit(True).alias("asks"))
    )
    right = (
        members.join(sizes, "target")
        .withColumn("m", F.pmod(F.xxhash64("member"), F.col("mb")))
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("qb") - 1)))
        .select("target", "q", F.col("m").cast("int").alias("m"), F.col("member").alias("set_id"), F.lit(False).alias("asks"))
    )
    rows = materialize(left.union(right))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        for part in parts(group, "target", "q", "m"):
            ask, have = part[part["asks"]], part[~part["asks"]]
            if not len(ask) or not len(have):
                continue
            tree = CountTree(have["n"].to_numpy(), vectors(have["counts"]), percent)
            query, found = tree.search(ask["n"].to_numpy(), vectors(ask["counts"]))
            asked, linked = ask[["set_id", "shingles"]].to_numpy(), set()
            there = have[["set_id", "shingles"]].to_numpy()
            for q, m in zip(query.tolist(), found.tolist(), strict=True):
                if q in linked or asked[q][0] == there[m][0]:
                    continue
                a, b = np.frombuffer(asked[q][1], np.uint64), np.frombuffer(there[m][1], np.uint64)
                both = len(a) + len(b) - len(np.union1d(a, b))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    linked.add(q)
                    links.append((asked[q][0], there[m][0]))
        return pd.DataFrame(links, columns=["src", "dst"]).astype("int64")

    return (
        rows.withColumn("task", tasks(rows, "target", "q", "m"))
        .join(sets, "set_id")
        .groupBy("task")
        .applyInPandas(compare, "src long, dst long")
    )


def within_bound(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(query, target)`` whose count vectors allow similarity."""

    def bound(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                both = np.minimum(vectors(frame["a"]), vectors(frame["b"])).sum(axis=1)
                yield frame.loc[(100 + percent) * both >= percent * frame["n"], ["query", "target"]]

    points = sets.select("set_id", "n", "counts")
    one = points.select(F.col("set_id").alias("query"), F.col("n").alias("n1"), F.col("counts").alias("a"))
    other = points.select(F.col("set_id").alias("target"), F.col("n").alias("n2"), F.col("counts").alias("b"))
    joined = pairs.join(one, "query").join(other, "target").select("query", "target", (F.col("n1") + F.col("n2")).alias("n"), "a", "b")
    return joined.mapInPandas(bound, "query long, target long")


def open_candidates(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(query, target)``: sets that share a key with a set of another component and may
    be similar to it by the bound on the overlap.
    """
    placed = shared.join(roots, "set_id")
    per_root = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = (
        per_root.groupBy("key")
        .agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("roots"), F.sum("n").alias("n"))
        .where("roots > 1")
        .select("key", "largest", blocks("n").alias("b"))
    )
    rows = placed.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("b")).cast("int"))
    have = rows.select("key", F.col("own").alias("block"), "set_id", "root", F.lit(False).alias("asks"))
    ask = rows.where("root != largest").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("block"), "set_id", "root", F.lit(True).alias("asks")
    )
    rows = materialize(have.union(ask))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for part in parts(group, "key", "block"):
            ask, have = part[part["asks"]], part[~part["asks"]]
            if not len(ask) or not len(have):
                continue
            tree = CountTree(have["n"].to_numpy(), vectors(have["counts"]), percent)
            query, at = tree.search(ask["n"].to_numpy(), vectors(ask["counts"]))
            own, root = ask["root"].to_numpy()[query], have["root"].to_numpy()[at]
            other = own != root
            found.update(zip(ask["set_id"].to_numpy()[query[other]].tolist(), root[other].tolist(), strict=True))
        return pd.DataFrame(list(found), columns=["query", "target"]).astype("int64")

    return (
        rows.withColumn("task", tasks(rows, "key", "block"))
        .join(sets.select("set_id", "n", "counts"), "set_id")
        .groupBy("task")
        .applyInPandas(search, "query long, target long")
        .distinct()
    )


def shared_keys(found: DataFrame) -> DataFrame:
    """``(key, set_id, copies)``: the keys that different sets share, one key where several
    are shared by the same sets. ``copies`` counts the documents with that set.
    """
    sets = found.where("n_shingles > 0").groupBy("set_id").agg(F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
    keys = sets.select(F.explode("keys").alias("key"), "set_id", "copies")
    several = F.count(F.lit(1)).over(Window.partitionBy("key")) > 1  # keys are most of the data, so they are dealt once
    shared = materialize(keys.withColumn("several", several).where("several").drop("several"))
    member = F.xxhash64("set_id")
    alike = shared.groupBy("key").agg(F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64(member)).alias("y"))
    return shared.join(alike.groupBy("x", "y").agg(F.min("key").alias("key")).select("key"), "key")


def link_sets(rows: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The set of every text and the component of every set that may have links.

    ``rows``: ``(row, text)`` with distinct numbers. Returns ``(row, n_shingles, set_id)`` and
    ``(set_id, root)``: sets with one ``root`` are joined by links.
    """
    found = materialize(summarise(rows, words, percent))
    shared = materialize(shared_keys(found))

    chosen = shared.select("set_id").distinct()
    chosen = found.select("set_id", "row").join(chosen, "set_id", "left_semi").groupBy("set_id").agg(F.min("row").alias("row"))
    sets = materialize(stored_sets(rows, chosen, words))

    hubs = shared.groupBy("key").agg(F.max_by("set_id", F.struct("copies", "set_id")).alias("target"))
    stars = shared.join(hubs, "key").where("set_id != target").select(F.col("set_id").alias("query"), "target").distinct()
    stars = materialize(within_bound(stars, sets, percent))
    hub_sets = stars.select("target").distinct().select("target", F.col("target").alias("member"))
    links = materialize(verify(stars, hub_sets, sets, percent))

    joined = contract(links).select(F.col("node").alias("set_id"), "root")
    roots = materialize(sets.select("set_id").join(joined, "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root")))
    rest = materialize(open_candidates(shared.select("key", "set_id"), roots, sets, percent))
    more = verify(rest, roots.select(F.col("root").alias("target"), F.col("set_id").alias("member")), sets, percent)

    ends = more.join(roots.select(F.col("set_id").alias("src"), F.col("root").alias("a")), "src")
    ends = ends.join(roots.select(F.col("set_id").alias("dst"), F.col("root").alias("b")), "dst")
    merged = contract(ends.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select(F.col("node").alias("root"), F.col("root").alias("to"))
    roots = roots.join(merged, "root", "left").select("set_id", F.coalesce("to", "root").alias("root"))
    return found.select("row", "n_shingles", "set_id"), roots


def smallest_ids(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """``(set_id, root, id)``: the smallest ``id`` among all ``texts`` of each set; those
    without words are left out. ``texts`` adds ``id`` to what ``link_sets`` returns.
    """
    sets = texts.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    return sets.join(roots, "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root"), "id")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents joined by links of similar texts.

    Two documents link when their sets of ``words``-word shingles (ASCII letters in lower
    case) have ``100 * intersection >= percent * union``; ``component_id`` is the smallest
    ``doc_id`` that links reach, null if none of them has one. A shorter text is one shingle.
    Texts that are null or have no word have an empty set and link with nothing. Rows are
    documents of their own even where ids repeat or are null. Needs ``doc_id`` and ``text``;
    other columns are ignored. ``stored``: ``docs`` is a table as read from its files.
    """
    rows = number_rows(docs if stored else docs.select("doc_id", "text"), stored)
    found, roots = link_sets(rows.select("row", "doc.text"), words, percent)
    texts = materialize(found.join(rows.select("row", F.col("doc.doc_id").alias("id")), "row"))
    sets = materialize(smallest_ids(texts, roots))
    components = sets.join(sets.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("set_id", "component_id")
    # One text may have very many copies: each set meets its texts in several tasks.
    spread = components.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    linked = texts.where("n_shingles > 0").withColumn("part", F.pmod("row", F.lit(SPREAD)).cast("int")).join(spread, ["set_id", "part"])
    empty = texts.where("n_shingles = 0").select(F.col("id").alias("doc_id"), "n_shingles", F.col("id").alias("component_id"))
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", "component_id").union(empty)


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id.

    Empty texts are no copies of each other and stay. Rows are documents of their own even
    where ids repeat or are null; null ids come last. Returns the columns of ``docs``.
    ``stored``: ``docs`` is a table as read from its files, which needs no second copy.
    """
    rows = number_rows(docs, stored)
    found, roots = link_sets(rows.select("row", "doc.text"), words, percent)
    ids = rows.select("row", F.struct(F.col("doc.doc_id").isNull().alias("unknown"), "doc.doc_id", "row").alias("id"))
    first = smallest_ids(found.join(ids, "row"), roots).groupBy("root").agg(F.min("id").alias("id")).select("id.row")
    kept = first.union(found.where("n_shingles = 0").select("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")

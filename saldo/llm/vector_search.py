"""Nearest vectors by inner product, found with a forest of random-projection trees.

Every tree halves the vectors again and again at the median of their projections on a random
direction. A query descends all trees through one shared priority queue, which always opens
the branch whose borders the query misses least, and meets the vectors of the first leaves
it reaches. These are compared exactly.

The forest is fitted on a bounded sample, and the number of leaves to visit is measured
there: as many as bring the wanted share of true neighbours. Clustered vectors need few
leaves, evenly spread ones many. All vectors are placed in every tree, and leaves are cut
into blocks of bounded size, so a crowded leaf is shared among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.session import materialize

TREES = 4
LEAF_ROWS = 1000
LEAF_SAMPLE = 8  # sampled vectors a leaf holds at least, on average
TEST_QUERIES = 250
BLOCK_ROWS = 4000  # vectors, or queries, of a leaf that meet in one comparison
DIGITS = 12  # scores that agree so far count as equal when the best are chosen


class Forest(NamedTuple):
    directions: np.ndarray  # tree, inner node, coordinate
    cuts: np.ndarray  # tree, inner node
    filled: np.ndarray  # tree, leaf: whether it holds any sampled vector
    longest: float  # norm of the longest vector
    sample: np.ndarray
    places: np.ndarray  # sampled vector, tree: its leaf
    visits: int = 0  # leaves a query visits

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors lifted on the unit sphere, where near means a large inner product."""
        scaled = vectors / self.longest
        return np.column_stack((scaled, np.sqrt(np.clip(1 - (scaled**2).sum(axis=1), 0, None))))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree, numbered through all trees."""
        trees, inner = self.cuts.shape
        found = np.empty((len(points), trees), np.int32)
        for tree in range(trees):
            node = np.zeros(len(points), np.int64)
            for _ in range(int(inner + 1).bit_length() - 1):
                beyond = np.einsum("ij,ij->i", points, self.directions[tree][node]) > self.cuts[tree][node]
                node = 2 * node + 1 + beyond
            found[:, tree] = node - inner + tree * (inner + 1)
        return found

    def route(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves that hold anything, those missed least first."""
        trees, inner = self.cuts.shape
        if not inner:
            return list(range(trees))[:most]
        point = np.append(query / np.linalg.norm(query), 0)
        misses = (self.directions @ point - self.cuts).tolist()
        queue, found = [(0.0, tree, 0) for tree in range(trees)], []
        while queue and len(found) < most:
            missed, tree, node = heappop(queue)
            if node >= inner:
                if self.filled[tree, node - inner]:
                    found.append(node - inner + tree * (inner + 1))
                continue
            beyond = misses[tree][node]
            heappush(queue, (missed, tree, 2 * node + 1 + (beyond > 0)))
            heappush(queue, (max(missed, abs(beyond)), tree, 2 * node + 1 + (beyond <= 0)))
        return found


def fit(sample: np.ndarray, longest: float, rows: int, k: int, recall: float) -> Forest:
    """A forest for ``rows`` vectors, and how many leaves a query must visit in it."""
    depth = max(0, int(np.log2(max(1, min(rows / LEAF_ROWS, len(sample) / LEAF_SAMPLE)))))
    inner, trees = (1 << depth) - 1, TREES if depth else 1
    rng = np.random.default_rng(17)
    forest = Forest(np.zeros((trees, inner, sample.shape[1] + 1)), np.zeros((trees, inner)), np.zeros((trees, inner + 1), bool), longest, sample, np.empty(0))
    points = forest.points(sample)
    for tree in range(trees):
        members = [np.arange(len(points))]
        for node in range(inner):
            own = members[node]
            ends = rng.choice(own, 2, replace=False) if len(own) > 1 else [0, 0]
            direction = points[ends[0]] - points[ends[1]]
            if not direction.any():
                direction = rng.normal(size=points.shape[1])
            forest.directions[tree, node] = direction / np.linalg.norm(direction)
            along = points[own] @ forest.directions[tree, node]
            forest.cuts[tree, node] = np.median(along) if len(own) else 0
            members += [own[along <= forest.cuts[tree, node]], own[along > forest.cuts[tree, node]]]
    placed = forest.leaves(points)
    forest.filled.ravel()[np.unique(placed)] = True

    asked = rng.permutation(len(sample))[:TEST_QUERIES]
    first = []
    for query in asked:
        scores = sample @ sample[query]
        scores[query] = -np.inf
        best = np.argsort(-scores)[: min(k, len(sample) - 1)]
        order = np.full(forest.filled.size, forest.filled.size)
        route = forest.route(sample[query], forest.filled.size)
        order[route] = np.arange(len(route))
        first.append(order[placed[best]].min(axis=1))
    visit = np.sort(np.concatenate(first))
    enough = int(visit[int(np.ceil(recall * len(visit))) - 1]) + 1 if len(visit) else 1
    return forest._replace(places=placed, visits=max(trees, enough))


def least_score(forest: Forest, query: np.ndarray, route: list[int], k: int) -> float:
    """A score that the best ``k`` vectors on the route reach, as ``k`` sampled ones do."""
    visited = np.zeros(forest.filled.size, bool)
    visited[route] = True
    scores = forest.sample[visited[forest.places].any(axis=1)] @ query
    if len(scores) < k:
        return -np.inf
    least = np.partition(scores, -k)[-k]
    return least - 1e-9 * max(1, abs(least))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def place(points: DataFrame, forest: Forest, k: int) -> DataFrame:
    """``(point, first_id, vector, leaves, route, least)``: where each point lies, and if it
    asks, which leaves it visits and what score the ``k`` best there have at least. Vectors are the bytes of their numbers from here on.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch.column("vector"))
            exact = vectors.astype(np.float64)
            routes = [forest.route(v, forest.visits) if asks else None for v, asks in zip(exact, batch.column("asks").to_pylist(), strict=True)]
            least = [least_score(forest, v, route, k) if route else None for v, route in zip(exact, routes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("point"),
                    batch.column("first_id"),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                    pa.array(list(forest.leaves(forest.points(exact))), pa.list_(pa.int32())),
                    pa.array(routes, pa.list_(pa.int32())),
                    pa.array(least, pa.float64()),
                ],
                ["point", "first_id", "vector", "leaves", "route", "least"],
            )

    schema = "point long, first_id long, vector binary, leaves array<int>, route array<int>, least double"
    return points.select("point", F.col("ids")[0].alias("first_id"), "vector", "asks").mapInArrow(scan, schema)


def compare(placed: DataFrame, k: int, number: type) -> DataFrame:
    """``(query, point, first_id, score)``: the best ``k`` points of each block a query visits.
    Vectors hold numbers of the type ``number``.
    """
    members = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("members"))
    queries = placed.select(F.explode("route").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("queries"))
    sizes = members.join(queries, "leaf").select(
        "leaf", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("mb"), F.ceil(F.col("queries") / BLOCK_ROWS).cast("int").alias("qb")
    )
    sizes = F.broadcast(materialize(sizes))  # a row per leaf of the forest, whose size is bounded

    def spread(side: str, own: str, other: str, asks: bool) -> DataFrame:
        rows = placed.select(F.explode(side).alias("leaf"), "point", "first_id", "vector", "least").join(sizes, "leaf")
        dealt = F.pmod(F.xxhash64("point"), F.col(own)).cast("int").alias(own)
        return rows.select("leaf", dealt, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "point", "first_id", "vector", "least", F.lit(asks).alias("asks"))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first_id", kind="stable")
        ask, have = rows[rows["asks"]], rows[~rows["asks"]]
        found = [pd.DataFrame({"query": [], "point": [], "first_id": [], "score": []})]
        if len(ask) and len(have):
            there = np.frombuffer(b"".join(have["vector"]), number).astype(np.float64).reshape(len(have), -1)
            points, ids = have["point"].to_numpy(), have["first_id"].to_numpy()
            for start in range(0, len(ask), 256):
                part = ask.iloc[start : start + 256]
                vectors = np.frombuffer(b"".join(part["vector"]), number).astype(np.float64).reshape(len(part), -1)
                scores = np.round(vectors @ there.T, DIGITS)
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                query, rank = np.nonzero(np.take_along_axis(scores, top, axis=1) >= part["least"].to_numpy()[:, None])
                at = top[query, rank]
                exact = np.einsum("ij,ij->i", vectors[query], there[at])
                found.append(pd.DataFrame({"query": part["point"].to_numpy()[query], "point": points[at], "first_id": ids[at], "score": exact}))
        return pd.concat(found).astype({"query": "int64", "point": "int64", "first_id": "int64", "score": "float64"})

    columns = ["leaf", "mb", "qb", "point", "first_id", "vector", "least", "asks"]
    rows = spread("leaves", "mb", "qb", False).select(columns).union(spread("route", "qb", "mb", True).select(columns))
    return rows.groupBy("leaf", "mb", "qb").applyInPandas(best, "query long, point long, first_id long, score double")


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` without vectors that are null, all zero, or hold null or
    non-finite numbers, and without rows that have no id. Where lengths differ, only the
    most common one takes part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))


def nearest(vectors: DataFrame, asking: Column, k: int = 20, recall: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row for which ``asking`` holds, the
    ``k`` other rows with the largest inner product, nearest first, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. ``recall`` is
    the share of true neighbours to find. The forest is fitted on about ``sample_rows``
    vectors; every row is indexed. See ``usable`` for rows that take no part. Rows that
    repeat an id are points of their own. Fewer than ``k`` rows give all of them.
    """
    rows = usable(vectors).select("vec_id", "vector", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    asked = rows.where(asking).select(F.col("vec_id").alias("query_id"), "a", "b")
    # Equal vectors are one point. Of its ids the first k + 1 are enough for any answer.
    order = F.row_number().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    points = rows.withColumn("copy", order).where(F.col("copy") <= k + 1)
    points = points.groupBy("a", "b").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector"))
    points = points.join(asked.select("a", "b", F.lit(True).alias("asks")).distinct(), ["a", "b"], "left")
    points = materialize(points.withColumn("point", F.monotonically_increasing_id()))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, longest = points.agg(F.count(F.lit(1)), F.max(norm)).first()
    share = min(1.0, sample_rows / max(1, count))
    sample = points.where(F.pmod(F.col("b"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()["vector"].combine_chunks()
    if not count or not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sampled = matrix(sample)
    placed = materialize(place(points, fit(sampled.astype(np.float64), longest, count, k, recall), k + 1))

    found = compare(placed, k + 1, sampled.dtype.type).groupBy("query", "point", "first_id").agg(F.max("score").alias("score"))
    ahead = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))
    found = found.withColumn("place", ahead).where(F.col("place") <= k + 1).drop("place")
    found = found.join(points.select("point", "ids"), "point").select("query", (F.col("query") == F.col("point")).alias("own"), "score", F.explode("ids").alias("vec_id"))
    place_of = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("place", place_of).where(F.col("place") <= k + 1)
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score", "own"))).alias("near"))
    lists = points.join(lists, F.col("point") == F.col("query")).select("a", "b", "near")

    # The query's own row, where it is among the nearest, makes room for the next one.
    itself = F.expr("array_position(transform(near, x -> x.own and x.vec_id = query_id), true)")
    answers = asked.join(lists, ["a", "b"]).withColumn("itself", itself)
    others = F.expr(f"slice(filter(near, (x, i) -> i + 1 != itself), 1, {int(k)})")
    answers = answers.select("query_id", F.posexplode(others).alias("rank", "other"))
    return answers.select("query_id", (F.col("rank") + 1).alias("rank"), "other.vec_id", "other.score")

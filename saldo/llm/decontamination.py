"""Finds passages of benchmark items in documents, edited copies included.

Windows of an item's size are embedded by random walks: a walk reads one character a step,
and a random bit for step and character says whether it moves on. Two texts at a small edit
distance fall into step again after each edit, so their walks differ in few places. A window
is alike when a few characters sampled from its walk equal the item's. That is repeated with
new walks until a copy at the allowed distance is found with probability RECALL. Alike windows
are compared with the item by exact edit distance.

Not every window can hold a copy. An item with room for ``k`` edits is cut into ``k + 1``
pieces, of which every copy keeps one unchanged, and ``k`` edits destroy at most ``4 * k`` runs
of four characters. Windows start where a piece places them and need enough of the item's runs,
different ones among them.

Items of a few words have no room for edits and are looked for word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from saldo.llm.words import LOWER, SPACE, Texts, hashes, slices, spans, windows
from saldo.session import number_rows

LEAST_WORDS = 8  # shorter items must match exactly
ALLOWED_PERCENT = 10  # edits per 100 characters of an item
PIECE_SIZES = (8, 6)  # characters of a piece that are looked up; items of 8 words have room for 6
PIECE_BITS, RUN_BITS = 22, 12
RUN = 4
RECALL = 0.999  # share of the copies at the allowed distance that the walks find
SAMPLED = 3  # characters compared per walk
AT_ONCE = 8  # walks that are taken together
PERIOD = 256  # steps after which a walk's random bits repeat
FACTOR = 0x9E3779B97F4A7C15
COMPARED = 1 << 20  # characters around places that are tested at once
WINDOWED = 1 << 20  # characters in windows that are embedded at once
ITEMS_PER_SCAN = 5000

# White space, and ASCII characters other than letters and digits.
BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def normal_words(text: str | None) -> list[str]:
    """Words with ASCII letters in lower case."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def normal_texts(texts: Texts) -> Texts:
    """The texts in lower case with single spaces between words."""
    solid = ~SPACE[texts.data]
    after_word = np.concatenate(([False], solid))
    after_word[texts.bounds] = False
    kept = solid | after_word[:-1]
    data = np.where(solid, LOWER[texts.data], np.uint8(0x20))[kept]
    return Texts(texts.first, data, np.concatenate(([0], np.cumsum(kept)))[texts.bounds])


def symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each character, and where the characters start. Equal characters have
    equal bytes; a few different ones do too.
    """
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return (np.add.reduceat(data, starts, dtype=np.uint8) if len(starts) < len(data) and len(starts) else data[starts]), starts


def runs_of(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each place on as one number, filled up with zeros."""
    padded = np.concatenate((codes, np.zeros(8, np.uint8)))
    return np.ndarray(len(codes), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * size) - 1)


def bucket(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * np.uint64(FACTOR)) >> np.uint64(64 - bits)


def walks_needed(size: int) -> int:
    """Walks after which an item of ``size`` characters is found with probability RECALL.

    At ALLOWED_PERCENT edits, the walks of an item and its copy agree in 58% of their steps at
    50 characters, 43% at 230, 37% at 400 and 28% at 1,100; chance alone gives 12%. The curve
    below runs through these measured shares.
    """
    agree = min(0.6, 0.12 + 0.46 * (50 / size) ** 0.32)
    return int(np.ceil(np.log(1 - RECALL) / np.log(1 - agree**SAMPLED)))


@cache
def walks(group: int) -> tuple[np.ndarray, np.ndarray]:
    """AT_ONCE walks: their random bits per step, walk and character, and the shares of their
    length where they are sampled.
    """
    rng = np.random.default_rng((13, group))
    moves = rng.integers(0, 2, (PERIOD, AT_ONCE, 256), np.uint8)
    moves[:, :, 0] = 0  # stays at the end of a window
    return moves.reshape(PERIOD, -1), rng.random((AT_ONCE, 1, SAMPLED))


def window_rows(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of characters per window, filled up with zeros."""
    offsets = np.arange(int(sizes.max()) + 1)
    at = np.clip(starts[:, None] + offsets, 0, len(codes) - 1)
    return np.where(offsets < sizes[:, None], codes[at], np.uint8(0))


def sample(rows: np.ndarray, sizes: np.ndarray, group: int) -> np.ndarray:
    """SAMPLED characters of each walk of a group through each window, walks first. A walk takes
    two steps for each character of its window.
    """
    moves, shares = walks(group)
    at = (2 * sizes[:, None] * shares).astype(np.int64)
    flat, place = rows.ravel(), np.tile(np.arange(len(rows)) * rows.shape[1], (AT_ONCE, 1))
    own_moves = 256 * np.arange(AT_ONCE)[:, None]
    trace = np.empty((int(at.max()) + 1, *place.shape), np.uint8)
    for step in range(len(trace)):
        np.take(flat, place, out=trace[step], mode="clip")
        place += moves[step % PERIOD].take(trace[step] + own_moves)
    return trace[at, np.arange(AT_ONCE)[:, None, None], np.arange(len(rows))[:, None]]


def edits_to_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any part of ``text``, and where that part
    ends. One bit per character of ``item`` tells how the distance changes along a column.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = full, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        best = min(best, (distance, end))
    return best


class Pieces:
    """Pieces of one size of all items, sorted, with a table that rules most places out."""

    def __init__(self, found: list[tuple[int, int, int]]):
        code, item, offset = (np.array(c, t) for c, t in zip(zip(*found, strict=True), (np.uint64, np.int64, np.int64), strict=True))
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.offset = code[order], item[order], offset[order]
        self.some = np.zeros(1 << PIECE_BITS, bool)
        self.some[bucket(code, PIECE_BITS)] = True

    def places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(item, start)``: where an item would start, for each piece in the text."""
        at = np.flatnonzero(self.some[bucket(values, PIECE_BITS)])
        low, high = (np.searchsorted(self.code, values[at], side) for side in ("left", "right"))
        count = high - low
        piece = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.item[piece], np.repeat(at, count) - self.offset[piece]


class Index:
    """Benchmark items: long ones by their pieces, short ones by their words."""

    def __init__(self, items: list[Row]):
        words = {r.item_id: normal_words(r.text) for r in items if r.item_id is not None}
        words = {i: w for i, w in words.items() if w}
        self.ids, self.texts = list(words), [" ".join(w) for w in words.values()]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.allowed = self.sizes * ALLOWED_PERCENT // 100
        self.runs = np.zeros((len(self.ids), 1 << RUN_BITS), bool)
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        self.short: dict[int, dict[int, list[tuple[int, bytes, int]]]] = {}
        for item, own in enumerate(words.values()):
            data = np.frombuffer(self.texts[item].encode(), np.uint8)
            if len(own) < LEAST_WORDS:
                found = spans(Texts(0, data, np.array([0, len(data)])), BREAKS)
                if count := len(found.starts):
                    run = int(windows(hashes(data, found.starts, found.ends), found.bounds, count)[0][0])
                    self.short.setdefault(count, {}).setdefault(run, []).append((item, data.tobytes(), int(found.starts[0])))
                continue
            codes, _ = symbols(data)
            self.runs[item, bucket(runs_of(codes, RUN)[: len(codes) - RUN + 1], RUN_BITS)] = True
            step = len(codes) // (int(self.allowed[item]) + 1)
            size = next(s for s in PIECE_SIZES if s <= step)
            code = runs_of(codes, size)
            pieces.setdefault(size, []).extend((int(code[i * step]), item, i * step) for i in range(int(self.allowed[item]) + 1))
        self.distinct_runs = np.count_nonzero(self.runs, axis=1)
        self.pieces = {size: Pieces(found) for size, found in pieces.items()}
        self.groups = np.array([-(-walks_needed(size) // AT_ONCE) for size in self.sizes], np.int64)
        self.samples = np.zeros((int(self.groups.max(initial=0)), AT_ONCE, len(self.ids), SAMPLED), np.uint8)
        codes, _ = symbols(np.frombuffer("".join(self.texts).encode(), np.uint8))
        starts, order = np.cumsum(self.sizes) - self.sizes, np.argsort(self.sizes, kind="stable")
        step = WINDOWED // int(self.sizes.max(initial=1)) + 1
        for some in (order[low : low + step] for low in range(0, len(order), step)):
            rows = window_rows(codes, starts[some], self.sizes[some])
            for group in range(int(self.groups[some].max())):
                self.samples[group][:, some] = sample(rows, self.sizes[some], group)

    def alike(self, codes: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether the samples of some walk are the same in the item and its window.

        Windows are in order of item and start. Once one is alike, those close to it are left
        out, as the exact comparison covers them.
        """
        found = np.zeros(len(item), bool)
        place = np.cumsum((np.diff(item, prepend=-1) != 0) | (np.diff(start, prepend=0) > self.allowed[item]))
        if len(item):
            rows = window_rows(codes, start, self.sizes[item])
            for group in range(int(self.groups[item].max())):
                left = np.flatnonzero(~np.isin(place, place[found]) & (group < self.groups[item]))
                if len(left):
                    own = self.samples[group][:, item[left]]
                    found[left] = (sample(rows[left], self.sizes[item[left]], group) == own).all(axis=2).any(axis=0)
        return found

    def share_runs(self, runs: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Places of the windows around which enough of their item's runs are found.

        Equal runs count once in a second test. Otherwise a common word, repeated often enough,
        would pass for any item that has it.
        """
        allowed = self.allowed[item]
        reach = int((self.sizes[item] + 2 * allowed).max())
        around = np.lib.stride_tricks.sliding_window_view(runs, reach)[start - allowed]
        around += (item << RUN_BITS)[:, None]
        shared = self.runs.ravel().take(around)
        good = np.flatnonzero(np.count_nonzero(shared, axis=1) >= self.sizes[item] - RUN + 1 - RUN * allowed)
        own = np.sort(np.where(shared[good], around[good], -1), axis=1)
        distinct = np.count_nonzero(np.diff(own, axis=1, prepend=-1), axis=1)
        return good[distinct >= self.distinct_runs[item[good]] - RUN * allowed[good]]

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Distinct ``(item, start)`` of the windows that are alike to an item."""
        kept = [np.empty((0, 2), np.int64)]
        width = int((self.sizes + 2 * self.allowed).max(initial=0))
        runs = np.pad(bucket(runs_of(codes, RUN), RUN_BITS).astype(np.int64), width)
        for size, pieces in self.pieces.items():
            item, start = pieces.places(runs_of(codes, size))
            order = np.argsort(self.sizes[item], kind="stable")
            item, start = item[order], start[order]
            for low in range(0, len(item), COMPARED // width + 1):
                i, s = item[low : low + COMPARED // width + 1], start[low : low + COMPARED // width + 1]
                good = self.share_runs(runs, i, s + width)
                kept.append(np.column_stack((i[good], s[good])))
        possible = np.unique(np.concatenate(kept), axis=0)
        step = WINDOWED // int(self.sizes.max(initial=1)) + 1
        alike = [self.alike(codes, *possible[low : low + step].T) for low in range(0, len(possible), step)]
        return possible[np.concatenate(alike)] if alike else possible


def search_short(index: Index, texts: Texts) -> Iterator[tuple[int, int, int]]:
    """``(document, item, first byte)`` of the short items in normal texts."""
    if not index.short:
        return
    found = spans(texts, BREAKS)
    words = hashes(texts.data, found.starts, found.ends)
    for count, items in index.short.items():
        runs, at = windows(words, found.bounds, count)
        hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
        owner = np.searchsorted(found.bounds, at[hits], "right") - 1
        for doc, run, byte in zip(owner.tolist(), runs[hits].tolist(), found.starts[at[hits]].tolist(), strict=True):
            for item, text, lead in items[run]:
                first = byte - lead
                if first >= texts.bounds[doc] and texts.data[first : min(first + len(text), texts.bounds[doc + 1])].tobytes() == text:
                    yield doc, item, first


def search(index: Index, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item, edits, first character)`` of the best match per document and item.

    Characters count in the text with single spaces between words.
    """
    for texts in map(normal_texts, slices(column)):
        codes, starts = symbols(texts.data)
        bounds, byte = np.searchsorted(starts, texts.bounds), np.append(starts, len(texts.data))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, item, first in search_short(index, texts):
            match = (0, int(np.searchsorted(starts, first) - bounds[doc]))
            best[doc, item] = min(best.get((doc, item), match), match)
        item, start = index.candidates(codes).T
        # Neighbouring places of one item are compared as one stretch.
        low, high = start - index.allowed[item], start + index.sizes[item] + index.allowed[item]
        cuts = np.flatnonzero((np.diff(item) != 0) | (low[1:] > high[:-1])) + 1
        begins, ends = np.concatenate(([0], cuts))[: len(item)], np.append(cuts, len(item))[: len(item)]
        for i, a, b in zip(item[begins].tolist(), low[begins].tolist(), high[ends - 1].tolist(), strict=True):
            first, last = np.searchsorted(bounds, (max(a, 0), min(b, len(codes)) - 1), "right") - 1
            for doc in range(int(first), int(last) + 1):
                left, right = max(a, int(bounds[doc])), min(b, int(bounds[doc + 1]))
                text = texts.data[byte[left] : byte[right]].tobytes().decode(errors="replace")
                edits, end = edits_to_match(index.texts[i], text)
                if edits <= index.allowed[i]:
                    match = (edits, max(0, left - int(bounds[doc]) + end - int(index.sizes[i])))
                    best[doc, i] = min(best.get((doc, i), match), match)
        for (doc, i), (edits, first) in sorted(best.items()):
            yield texts.first + doc, i, edits, first


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits, start)``: documents with a passage of a benchmark item.

    A passage counts when ``edits`` is at most ALLOWED_PERCENT of the item's characters. Of the
    copies with as many edits as that, a share of RECALL is found; of exact copies, all are.
    Case of ASCII letters and kinds of white space make no difference. Items under
    LEAST_WORDS words count only where all their words stand unchanged. Null texts and items
    without a letter or digit match nothing. The benchmark is read in blocks of
    ITEMS_PER_SCAN items, each compared with all documents. Other columns are ignored.
    """
    schema = "doc_id long, item_id long, edits long, start long"
    docs, result = docs.select(F.col("doc_id").cast("long"), "text"), docs.sparkSession.createDataFrame([], schema)
    block: list[Row] = []

    def compare(items: list[Row]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(Index(items))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(search(shared.value, batch.column("text")))
                if found:
                    rows, items, edits, starts = zip(*found, strict=True)
                    ids = pa.array([shared.value.ids[i] for i in items], pa.int64())
                    columns = [batch.column("doc_id").take(pa.array(rows)), ids, pa.array(edits, pa.int64()), pa.array(starts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "start"])

        return docs.mapInArrow(scan, schema)

    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_PER_SCAN:
            result, block = result.union(compare(block)), []
    return result.union(compare(block)) if block else result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, stored: bool = False) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    ``stored``: ``docs`` is a table as read from its files, which needs no second copy.
    """
    rows = number_rows(docs, stored)
    found = contaminated(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")

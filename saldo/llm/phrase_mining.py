"""Phrases whose words keep company: frequent word sequences that rarely occur apart.

Documents are read in shards. A shard is indexed by its word ids: the symbols before all
sorted positions (the Burrows-Wheeler transform) of the text and of its reverse. A phrase
is a range in both orders, and a step extends the ranges of all phrases at once by the word
before or after them, which lists longer phrases with their counts. Counts are summed over
all shards.

A phrase is frequent only if all its parts are. So words are counted first, then pairs of
frequent words, then runs of three whose pairs are frequent, and whole phrases only where
all of these are. The shards learn what is frequent from bitmaps of hashes. Their size is bounded, so a larger
corpus may fill them; then more phrases are counted in vain, but none is missed, and all
final counts are sums per phrase text, whatever the hashes do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.words import LOWER, SPACE, Spans, Texts, hashes, mix, slices, spans
from saldo.session import batches_of, materialize

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SHARD_BYTES = 2 << 20
BATCH_BYTES = 1 << 20  # of the batches that shards are gathered from
BITS_PER_PHRASE = 16
LARGEST_BITMAP = 1 << 29  # bits; 64 MB
BUCKET = 1 << 15  # bits in one row of Spark's bitmaps
MAX_WORDS = 4
AFTER = np.uint64(0x9E3779B97F4A7C15)


class Shard(NamedTuple):
    """The words of some whole documents, in order."""

    texts: Texts
    words: Spans
    langs: pa.Array  # of each word's document
    hashes: np.ndarray  # of each word together with its language
    follows: np.ndarray  # whether a word continues the piece of the word before


def read_shard(lang: pa.Array, texts: Texts) -> Shard:
    words = spans(texts, SPACE | PIECE_ENDS)
    doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    langs = lang.slice(texts.first, len(words.bounds) - 1).cast(pa.string()).fill_null("und")
    names = langs.dictionary_encode()
    salts = np.array([int.from_bytes(n.encode(), "little") % ((1 << 61) - 1) for n in names.dictionary.to_pylist()], np.uint64)
    values = hashes(LOWER[texts.data], words.starts, words.ends)
    values = mix(values + mix(salts)[names.indices.to_numpy()][doc]) if len(doc) else values
    follows = np.ones(len(doc) + 1, bool)
    follows[words.bounds] = False
    follows[np.searchsorted(words.starts, np.flatnonzero(PIECE_ENDS[texts.data]))] = False
    return Shard(texts, words, langs.take(pa.array(doc)), values, follows[:-1])


def word_texts(shard: Shard, at: np.ndarray) -> pa.Array:
    """The words at these positions as strings, A-Z in lower case."""
    starts, sizes = shard.words.starts[at], (shard.words.ends - shard.words.starts)[at]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    data = LOWER[shard.texts.data[source]]
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def numbered(values: np.ndarray) -> np.ndarray:
    """Equal values as equal numbers, from 0 in order of appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    return np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))


class Ranges(NamedTuple):
    """Phrases of one length as ranges of both sorted orders."""

    low: np.ndarray  # first row in the order of the text
    low_back: np.ndarray  # first row in the order of the reversed text
    size: np.ndarray  # number of occurrences


def sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of numbers from 0 to below 2**31 in order. Sorting each pair as one number is
    several times faster than sorting positions by their values.
    """
    pairs = high.astype(np.int64) << 31
    pairs |= low
    pairs.sort()
    return pairs >> 31, pairs & ((1 << 31) - 1)


class Order:
    """Positions sorted by the symbols from there on.

    ``symbols`` are word ids from 1; 0 separates stretches, and one stands at each end.
    Sorting by the first ``depth`` symbols is enough to extend phrases up to that length.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        rows = order = np.arange(len(symbols))
        for ahead in range(depth - 1, -1, -1):
            order = order[sorted_pairs(np.append(symbols[ahead:], np.zeros(ahead, symbols.dtype))[order], rows)[1]]
        self.positions = order
        self.symbols = symbols[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        # Rows that begin with one symbol are in the order of what follows it.
        self.earlier = np.empty_like(order)  # of each row, the row that begins one symbol earlier
        self.earlier[sorted_pairs(symbols[order - 1], rows)[1]] = rows


class PhraseIndex:
    """Lists all phrases of a text of word ids with their counts, length by length."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, self.depth = symbols, depth

    @cached_property
    def order(self) -> Order:
        return Order(self.symbols, self.depth)

    @cached_property
    def reverse(self) -> Order:
        return Order(self.symbols[::-1], self.depth)

    def words(self) -> Ranges:
        starts = self.order.starts
        size = np.diff(starts)[1:]
        return Ranges(starts[1:-1][size > 0], starts[1:-1][size > 0], size[size > 0])

    def extend(self, phrases: Ranges, after: bool) -> Ranges:
        """Every phrase with each word that occurs before it, or ``after`` it."""
        order = self.reverse if after else self.order
        low, other = (phrases.low_back, phrases.low) if after else (phrases.low, phrases.low_back)
        first = np.cumsum(phrases.size) - phrases.size
        phrase = np.repeat(np.arange(len(low)), phrases.size)
        row = order.earlier[np.arange(len(phrase)) + np.repeat(low - first, phrases.size)]
        phrase, row = sorted_pairs(phrase, row)
        symbol = order.symbols[row]
        start = np.flatnonzero(changes(phrase) | changes(symbol))
        size = np.diff(np.append(start, len(row)))
        # Of a phrase's rows in the other order, those with smaller neighbours come first.
        beside = other[phrase[start]] + start - first[phrase[start]]
        word = symbol[start] > 0
        grown, beside, size = row[start][word], beside[word], size[word]
        return Ranges(beside, grown, size) if after else Ranges(grown, beside, size)

    def places(self, phrases: Ranges) -> np.ndarray:
        """Where each phrase occurs first in the sorted order, as a text position."""
        return self.order.positions[phrases.low]


class Bitmap(NamedTuple):
    """Hashes of frequent runs of words; may hold others too, but misses none."""

    bits: np.ndarray

    def holds(self, values: np.ndarray) -> np.ndarray:
        at = values & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bitmap(frequent: DataFrame) -> Bitmap:
    """The bitmap of column ``hash``; its size follows the number of rows up to a bound."""
    wanted, bits = frequent.count() * BITS_PER_PHRASE, BUCKET
    while bits < min(wanted, LARGEST_BITMAP):
        bits *= 2
    position = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    rows = frequent.select(position.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
    found = np.zeros((bits // BUCKET, BUCKET // 8), np.uint8)
    for row in rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toLocalIterator():
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return Bitmap(found.ravel())


def run_hashes(shard: Shard, length: int) -> np.ndarray:
    """For every word the hash of the ``length`` words from there on."""
    found = shard.hashes
    for ahead in range(1, length):
        found = mix(found * AFTER + np.append(shard.hashes[ahead:], np.zeros(ahead, np.uint64))[: len(found)])
    return found


def indexed(shard: Shard, frequent: Sequence[Bitmap], depth: int) -> tuple[PhraseIndex, np.ndarray]:
    """The index of the shard's frequent words, cut where a pair is not frequent. Also which
    word of the shard stands at each text position (-1: a separator).
    """
    kept, joined = frequent[0].holds(shard.hashes), shard.follows
    if len(frequent) > 1:
        joined = joined & np.concatenate(([False], frequent[1].holds(run_hashes(shard, 2))))[:-1]
    joined = joined & kept & np.concatenate(([False], kept[:-1]))[: len(kept)]
    alone = ~joined & ~np.append(joined[1:], False)[: len(kept)]
    at = np.flatnonzero(kept & ~alone)
    place = np.arange(len(at)) + np.cumsum(~joined[at])
    words = np.full(len(at) + int((~joined[at]).sum()) + 1, -1)
    words[place] = at
    symbols = np.zeros(len(words), np.int32)
    if len(at):
        symbols[place] = numbered(shard.hashes[at]) + 1
    return PhraseIndex(symbols, depth), words


def count_words(shard: Shard) -> pa.RecordBatch:
    word = numbered(shard.hashes)
    counts = np.bincount(word)
    at = np.empty_like(counts)
    at[word] = np.arange(len(word))
    columns = [shard.langs.take(pa.array(at)), word_texts(shard, at), pa.array(shard.hashes[at].view(np.int64)), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash", "n"])


def count_runs(shard: Shard, frequent: Sequence[Bitmap]) -> pa.RecordBatch:
    """Runs of one word more than those in ``frequent``, by hash alone."""
    length = len(frequent) + 1
    index, at = indexed(shard, frequent, length)
    found = index.words()
    for _ in range(1, length):
        found = index.extend(found, after=False)
    values = run_hashes(shard, length)[at[index.places(found)]]
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(found.size)], ["hash", "n"])


def count_phrases(shard: Shard, frequent: Sequence[Bitmap]) -> Iterator[pa.RecordBatch]:
    """Phrases of two words and more whose parts are all frequent."""
    index, at = indexed(shard, frequent, MAX_WORDS)
    triples = frequent[2].holds(run_hashes(shard, 3))
    found = index.words()
    for length in range(2, MAX_WORDS + 1):
        found = index.extend(found, after=length % 2 == 1)
        first = at[index.places(found)]
        if length > 2:  # the run at the end is new
            hopeful = triples[first] & triples[first + length - 3]
            found, first = Ranges(*(column[hopeful] for column in found)), first[hopeful]
        text = pc.binary_join_element_wise(*(word_texts(shard, first + i) for i in range(length)), " ")
        columns = [shard.langs.take(pa.array(first)), text, pa.array(np.full(len(first), length, np.int32)), pa.array(found.size)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def per_shard(docs: DataFrame, count: Callable[[Shard], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``count`` yields for the shards of all documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.column("text").nbytes
            if size >= SHARD_BYTES:
                yield from shards(waiting)
                waiting, size = [], 0
        yield from shards(waiting)

    def shards(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches:
            table = pa.Table.from_batches(batches)
            text = pa.concat_arrays([c.cast(pa.large_string()) for c in table["text"].chunks])
            lang = pa.concat_arrays([c.cast(pa.string()) for c in table["lang"].chunks])
            size = text.nbytes  # in equal shards, since a small rest would be counted apart
            for texts in slices(text, size // max(1, round(size / SHARD_BYTES))):
                yield from count(read_shard(lang, texts))

    return docs.select("lang", "text").mapInArrow(scan, schema)


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, a)``: all phrases of up to four words that occur at least
    ``min_count`` times in their language; and ``(lang, n)``: all words of each language.
    """
    counted = per_shard(docs, lambda shard: iter([count_words(shard)]), "lang string, phrase string, hash long, n long")
    counted = materialize(counted.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= min_count)
    known = [bitmap(frequent)]
    for _ in range(2, MAX_WORDS):
        runs = per_shard(docs, lambda shard, known=tuple(known): iter([count_runs(shard, known)]), "hash long, n long")
        runs = runs.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        known.append(bitmap(materialize(runs.select("hash"))))

    longer = per_shard(docs, lambda shard: count_phrases(shard, known), "lang string, phrase string, words int, n long")
    longer = longer.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    single = frequent.select("lang", "phrase", F.lit(1).alias("words"), F.col("n").alias("a"))
    return materialize(single.union(longer)), totals


def first_words(count: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def last_words(count: Column) -> Column:
    return first_words(-count)


def exact(count: str) -> Column:
    """Counts as decimals, since their products may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def without_contained(phrases: DataFrame, percent: int) -> DataFrame:
    """Drops phrases that occur mostly, to at least ``percent``, inside one longer phrase.

    One word more is enough to look at: what holds them inside a still longer phrase does
    so inside its parts too.
    """
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(first_words(F.col("words") - 1), last_words(F.col("words") - 1))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    found = phrases.where("words > 1").join(longer, ["lang", "phrase"], "left")
    contained = exact("most") * 100 >= exact("a") * percent
    return found.where(F.col("most").isNull() | ~contained).drop("most")


def mine_phrases(docs: DataFrame, min_count: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Texts (A-Z in lower case) are cut into pieces at ``.,;:!?`` and line ends, pieces into
    words at spaces and tabs. Phrases have two to four words of one piece and occur ``a``
    times, at least ``min_count``; ``n`` is the number of words in the language (null:
    ``und``). Of all cuts of a phrase into two parts that occur ``l`` and ``r`` times, the
    one with the lowest ``score = 2000000 * a / (l + r)``, rounded down, counts. A phrase
    that occurs to ``percent`` or more inside one longer phrase is left out. Ties go to the
    larger ``a``, then to the phrase first by code point. Null texts are empty; empty
    tables give no rows; needs ``lang`` and ``text`` and ignores other columns.
    """
    with batches_of(docs.sparkSession, BATCH_BYTES):
        phrases, totals = frequent_phrases(docs, min_count)
    parts = phrases.select("lang", "phrase", "a")
    cuts = without_contained(phrases, percent).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", first_words(F.col("k")).alias("left"), last_words(F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("both", exact("l") + exact("r")).withColumn("times", exact("a") * 2_000_000)
    lowest = F.min(F.struct(F.expr("times div both").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

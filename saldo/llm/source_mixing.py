"""Mixes the documents of several sources to target shares, as a schedule of word blocks.

The words of each source, in a shuffled order of its documents, are cut into blocks of
equal length. Slot i of the mix has the golden-ratio point ``frac(i * phi)``; the source
whose interval of cumulative weights holds the point fills the slot with its next block,
starting over when its blocks run out. Such points are spread so evenly that every stretch
of the mix has the right shares, not just the whole.

Everything is DataFrame expressions. Positions in a source and ranks of slots are running
totals, taken inside small chunks and shifted by the totals of the chunks before, so a
source with a third of all words is never sorted in one task. Each step stores its few
numbers per document or slot: one query for everything would be planned anew, as a whole,
after each of its shuffles, which costs the driver more memory than the steps together.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.session import materialize, number_rows

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
EPOCHS = 1.5  # length of the mix in lengths of the corpus
MAX_REPEATS = 2
BLOCK_WORDS = 4096
LEAST_BLOCKS = 256  # a source has this many blocks at least, where it has as many words
CHUNK_ROWS = 4096
GOLDEN = (sqrt(5) - 1) / 2


def document_sizes(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``(row, doc_id, source, size, place)``, size in words; null texts have none.

    ``row`` is unique once the result is stored. ``place`` shuffles the documents of a
    source: a hash of ``doc_id``, or of the text where that is null.
    """
    row = F.monotonically_increasing_id() if row is None else row
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(17))).otherwise(F.xxhash64(F.col("doc_id").cast("long"), F.lit(17)))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(row.alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), place.alias("place"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(sid, source, source_size, target)``: how many words the mix takes of each source.

    Sources in code-point order, null last, weigh WEIGHTS in turn. They share EPOCHS times
    all words by weight; no target exceeds MAX_REPEATS times its source, and what is cut
    off goes to the others by weight. The level of the uncapped sources is the highest that
    capping the sources one by one, fullest first, gives. One row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("sid", F.row_number().over(in_order) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("sid") % len(WEIGHTS) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * MAX_REPEATS)
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "sid")
    before, everywhere = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * EPOCHS - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sources = sources.withColumn("level", left / weights).withColumn("level", F.max("level").over(everywhere))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return sources.select("sid", "source", "source_size", target.alias("target"))


def running_total(rows: DataFrame, chunk: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Adds the total of ``amount`` over the rows of the same ``sid`` that come earlier.

    ``chunk`` grows with ``order`` and cuts a source into parts that fit one task. The rows
    are stored, as both the chunks' totals and the places inside them need them.
    """
    rows = materialize(rows.withColumn("chunk", chunk).withColumn("amount", amount))
    earlier = Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("sid", "chunk").agg(F.sum("amount").alias("total"))
    chunks = chunks.select("sid", "chunk", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("sid", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0))).join(chunks, ["sid", "chunk"])
    return rows.withColumn(name, F.col("offset") + F.col("inside")).drop("chunk", "amount", "inside", "offset")


def schedule(sources: DataFrame) -> DataFrame:
    """``(slot, sid, block)``: which block of which source fills each slot of the mix.

    ``sources``: stored targets with ``width``, the words of a block.
    """
    slots = F.col("target") / F.col("width")
    n_slots, n_sources = sources.where("source_size > 0").agg(F.sum(slots), F.count(F.lit(1))).first()
    n_slots, cells = round(n_slots or 0), max(1024, 4 * n_sources)

    upto = Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, 0)
    shares = sources.where("source_size > 0").withColumn("high", F.sum(slots).over(upto) / F.sum(slots).over(Window.partitionBy()))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("sid")), F.lit(0.0)))
    covered = F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))
    shares = shares.select("sid", "low", "high", F.ceil(F.col("source_size") / F.col("width")).alias("blocks"), F.explode(covered).alias("cell"))

    points = sources.sparkSession.range(n_slots).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    drawn = points.join(shares, "cell").where("point >= low and point < high").select("slot", "sid", "blocks")
    ranked = running_total(drawn, F.floor(F.col("slot") / (16 * CHUNK_ROWS)), ["slot"], F.lit(1), "rank")
    return ranked.where(F.col("rank") < F.col("blocks") * MAX_REPEATS).select("slot", "sid", (F.col("rank") % F.col("blocks")).alias("block"))


def mix_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """The mix: ``(slot, row, size, sid, start, first_word, words)``, one row for each
    piece of a document in each slot that takes it. ``start`` is the document's place in its
    source. Takes the stored results of ``document_sizes`` and ``source_targets``.

    The order within a source comes from hashes, so reruns agree.
    """
    width = F.least(F.lit(BLOCK_WORDS), F.greatest(F.lit(1), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    sources = sources.withColumn("width", width.cast("long"))
    chunks = sizes.count() // CHUNK_ROWS + 1
    shuffled = (
        sizes.where("size > 0")
        .join(sources, sizes["source"].eqNullSafe(sources["source"]))
        .select("row", "doc_id", "size", "sid", "width", "place")
    )
    part = F.floor((F.col("place") / 2.0**64 + 0.5) * chunks)
    placed = running_total(shuffled, part, ["place", "doc_id", "size", "row"], F.col("size"), "start")
    within = F.sequence(F.floor(F.col("start") / F.col("width")), F.floor((F.col("start") + F.col("size") - 1) / F.col("width")))
    pieces = placed.withColumn("block", F.explode(within)).withColumn("from", F.greatest("start", F.col("block") * F.col("width")))
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("width")) - F.col("from")
    pieces = pieces.select("row", "size", "sid", "start", "block", (F.col("from") - F.col("start")).alias("first_word"), words.alias("words"))
    return materialize(schedule(sources)).join(pieces, ["sid", "block"]).drop("block")


def taken_by_row(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``(row, taken, first_slot)`` of each document in the mix, see ``words_taken``; stored."""
    mixed = mix_sources(sizes, sources).groupBy("row")
    return materialize(mixed.agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")))


def words_taken(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, first_slot)`` for every document.

    ``taken`` counts the words the mix takes of it, repeats included; ``first_slot`` is the
    earliest slot with a piece of it, null if there is none. Documents without words are
    never taken. Rows that repeat a ``doc_id``, or have none, are documents of their own.
    """
    sizes = materialize(document_sizes(docs))
    sources = materialize(source_targets(sizes))
    every = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
    return every.join(taken_by_row(sizes, sources), "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"
    )


def take_documents(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents of the mix with all their columns, and ``words_taken`` of each.

    Documents that no slot takes go. ``stored``: ``docs`` is a table as read from its
    files, which needs no second copy.
    """
    rows = number_rows(docs.drop("words_taken"), stored)
    sizes = materialize(document_sizes(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), F.col("row")))
    taken = taken_by_row(sizes, materialize(source_targets(sizes)))
    return rows.join(taken.select("row", F.col("taken").alias("words_taken")), "row").select("doc.*", "words_taken")

"""A stored index for searching names and tax ids by fragment.

The index lists, for every run of up to three characters, which directory entries contain
it. A search reads the lists of its own runs, intersects them, and fetches only the blocks
of entries that remain. Lists are cut by block, so none grows with the directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.operators.browse import DIRECTORY_COLUMNS, directory_order

RUN_LENGTH = 3
BLOCK_ENTRIES = 4096
BUCKETS = 64  # folders the lists are spread over


def runs(text: Column, length: Column) -> Column:
    """The distinct runs of ``length`` characters; none for null or shorter texts."""
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, length)))


def bucket(run: Column) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(BUCKETS)).cast("int")


def build_name_index(directory: DataFrame, path: str) -> None:
    """Stores ``entries/`` (the directory, by block) and ``lists/`` (who contains a run)."""
    spark = directory.sparkSession
    numbered = directory.select(*DIRECTORY_COLUMNS, F.monotonically_increasing_id().alias("entry"))
    numbered = numbered.withColumn("block", F.floor(F.col("entry") / BLOCK_ENTRIES))
    numbered.write.partitionBy("block").parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    fields = F.array(F.struct(F.lit("name").alias("field"), F.lower("legal_name").alias("value")), F.struct(F.lit("tax id").alias("field"), F.col("tax_id").alias("value")))
    found = entries.select("block", "entry", F.explode(fields).alias("f")).select("block", "entry", "f.*")
    lengths = F.array(*map(F.lit, range(1, RUN_LENGTH + 1)))
    found = found.select("field", "block", "entry", F.explode(F.flatten(F.transform(lengths, lambda n: runs(F.col("value"), n)))).alias("run"))
    lists = found.groupBy("field", "run", "block").agg(F.collect_list("entry").alias("entries")).withColumn("bucket", bucket(F.col("run")))
    lists.repartition("bucket").sortWithinPartitions("bucket", "run").write.partitionBy("bucket").parquet(f"{path}/lists")


def wanted_lists(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """``(term, field, wanted, run, block, entries)``: the lists of the runs in each term."""
    lower = F.lower("term")
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(terms) if t], "term string")
    fields = F.array(F.struct(F.lit("name").alias("field"), lower.alias("value")), F.struct(F.lit("tax id").alias("field"), F.col("term").alias("value")))
    asked = asked.select("term", F.explode(fields).alias("f")).select("term", "f.*")
    found = runs(F.col("value"), F.least(F.length("value"), F.lit(RUN_LENGTH)))
    asked = asked.select("term", "field", F.size(found).alias("wanted"), F.explode(found).alias("run"))
    # The terms are a parameter, so their runs are few; named in the query, they limit what is read.
    named = [r["run"] for r in asked.select("run").distinct().collect()]
    buckets = [r["b"] for r in asked.select(bucket(F.col("run")).alias("b")).distinct().collect()]
    lists = spark.read.schema("field string, run string, block long, entries array<long>, bucket int").parquet(f"{path}/lists")
    return asked.join(lists.where(F.col("bucket").isin(buckets) & F.col("run").isin(named)), ["field", "run"])


def search_name_index(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """Directory entries per term whose lower-cased name contains the lower-cased term, or
    whose tax id contains it as given; ``position`` counts a term's entries by name and tax
    id. Terms without a match give no row, and the empty term matches nothing.
    """
    lists = wanted_lists(spark, path, terms).groupBy("term", "field", "block", "wanted").agg(F.collect_list("entries").alias("lists"))
    common = F.aggregate("lists", F.col("lists")[0], F.array_intersect)
    hits = lists.where(F.size("lists") == F.col("wanted")).select("term", "block", F.explode(common).alias("entry")).distinct()
    blocks = [r["block"] for r in hits.select("block").distinct().collect()]
    entries = spark.read.parquet(f"{path}/entries").where(F.col("block").isin(blocks)).drop("block")
    # Having all runs of a term does not mean that they follow each other.
    contains = F.contains(F.lower("legal_name"), F.lower("term")) | F.contains("tax_id", "term")
    found = hits.join(entries, "entry").where(contains)
    position = F.row_number().over(Window.partitionBy("term").orderBy(*directory_order())).cast("int")
    return found.select("term", position.alias("position"), *DIRECTORY_COLUMNS)

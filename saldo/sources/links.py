"""Hyperlinks of fetched directory pages, and the crawler's file selection over them.

Anchors are found with Spark's regular expressions, so pages are parsed inside the
scan's tasks; only the final URL resolution uses a small Arrow-batched UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.periods import archive_period
from saldo.functions.urls import resolve_url

# Comments, which run to the end of the page when left open.
COMMENT = r"(?s)<!--.*?(?:-->|\z)"
# An opening anchor tag, in any case, up to its closing ">"; quoted values may hold ">".
ANCHOR_TAG = r"(?is)<a(?:\s(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)?>"
# An href attribute with a double- or single-quoted value; spaces may surround "=".
HAS_HREF = r"(?is)\shref\s*=\s*[\"']"
HREF_QUOTE = r"(?is)\shref\s*=\s*([\"'])"
HREF_DOUBLE = r"(?is)\shref\s*=\s*\"([^\"]*)\""
HREF_SINGLE = r"(?is)\shref\s*=\s*'([^']*)'"

# Registry directories and the file each should list, in crawl order.
REGISTRY_TARGETS = (
    ("operadoras_ativas/", "Relatorio_cadop.csv"),
    ("operadoras_canceladas/", "Relatorio_cadop_canceladas.csv"),
    ("operadoras_suspensas/", "Relatorio_cadop_suspensas.csv"),
)
REGISTRY_BASE = "https://opendata.example/pda/"
LEDGER_ROOT = "https://opendata.example/pda/demonstracoes_contabeis/"


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched successfully; any other status counts as missing."""
    return pages.where(F.col("status") == 200).select("url", "html")


def extract_links(pages: DataFrame) -> DataFrame:
    """``(url, pos, href, link)``: each anchor with an href, numbered per page in
    document order, its href as written and resolved against the page URL."""
    anchors = F.filter(F.regexp_extract_all(F.regexp_replace("html", COMMENT, ""), F.lit(ANCHOR_TAG), 0), lambda tag: tag.rlike(HAS_HREF))
    exploded = fetched_pages(pages).select("url", F.posexplode(anchors).alias("i", "tag"))
    quote = F.regexp_extract(F.col("tag"), HREF_QUOTE, 1)
    href = F.when(quote == '"', F.regexp_extract(F.col("tag"), HREF_DOUBLE, 1)).otherwise(
        F.regexp_extract(F.col("tag"), HREF_SINGLE, 1)
    )
    links = exploded.select("url", (F.col("i") + 1).cast("int").alias("pos"), href.alias("href"))
    return links.withColumn("link", resolve_url(F.col("url"), F.col("href")))


def select_recent_archives(links: DataFrame, root: str = LEDGER_ROOT, n: int = 3) -> DataFrame:
    """The first ``n`` quarterly archive links of the newest year directories.

    Year directories are root-page hrefs that are exactly four ASCII digits once ``/``
    is stripped from both ends, visited newest first; inside each, ``.zip`` hrefs with
    a digit 1-4 followed anywhere later by ``t`` are kept in document order.
    """
    years = (
        links.where(F.col("url") == root)
        .select(F.regexp_replace(F.col("href"), r"^/+|/+$", "").alias("year_dir"))
        .where(F.col("year_dir").rlike(r"^[0-9]{4}$"))
        .distinct()
        .withColumn("url", F.concat(F.lit(root), F.col("year_dir"), F.lit("/")))
    )
    candidates = links.where(F.lower(F.col("href")).endswith(".zip") & F.col("href").rlike(r"[1-4].*[tT]"))
    chosen = candidates.join(years, "url")
    order = [F.col("year_dir").desc(), F.col("pos").asc()]
    head = chosen.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "year_dir", "href", "link"
    )


def select_latest_archives(links: DataFrame, root: str = LEDGER_ROOT, n: int = 3) -> DataFrame:
    """The ``n`` archive links of the newest quarters, by the period each file name
    carries under the lenient rule (not by listing order); links without a period are
    left out. Ties keep the newest year directory, then document order.
    """
    years = (
        links.where(F.col("url") == root)
        .select(F.regexp_replace(F.col("href"), r"^/+|/+$", "").alias("year_dir"))
        .where(F.col("year_dir").rlike(r"^[0-9]{4}$"))
        .distinct()
        .withColumn("url", F.concat(F.lit(root), F.col("year_dir"), F.lit("/")))
    )
    candidates = links.where(F.lower(F.col("href")).endswith(".zip") & F.col("href").rlike(r"[1-4].*[tT]"))
    file_name = F.regexp_extract(F.col("href"), r"([^/]*)$", 1)
    year, quarter = archive_period(file_name, lenient=True)
    dated = candidates.join(years, "url").select(
        "year_dir", "pos", "href", "link", year.alias("year"), quarter.alias("quarter")
    ).where(F.col("year").isNotNull())
    order = [F.col("year").desc(), F.col("quarter").desc(), F.col("year_dir").desc(), F.col("pos").asc()]
    head = dated.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "year_dir", "href", "link", "year", "quarter",
    )


def select_registry_files(
    links: DataFrame, targets: Sequence[tuple[str, str]] = REGISTRY_TARGETS, base: str = REGISTRY_BASE
) -> DataFrame:
    """Per registry directory, the first link whose href contains the target name
    without ``.csv`` (ignoring case); missing pages and misses give ``found = false``."""
    spark = links.sparkSession
    wanted = spark.createDataFrame(
        [(i, d, t, base + d, t.lower().removesuffix(".csv")) for i, (d, t) in enumerate(targets)],
        "ord int, directory string, target string, url string, stem string",
    )
    matches = links.join(wanted.select("url", "stem"), "url").where(
        F.lower(F.col("href")).contains(F.col("stem"))
    )
    first = matches.groupBy("url").agg(F.min_by(F.struct("href", "link"), F.col("pos")).alias("m"))
    return (
        wanted.join(first, "url", "left")
        .orderBy("ord")
        .select(
            "directory", "target", F.col("m").isNotNull().alias("found"),
            F.col("m.href").alias("href"), F.col("m.link").alias("link"),
        )
    )

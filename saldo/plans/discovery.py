"""Discovery jobs over the fetched directory pages of the publishing site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo import tables
from saldo.sources import links


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LISTING_PAGES)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hyperlink on the fetched pages, in document order, resolved."""
    return links.extract_links(_pages(spark, tables_dir))


def discover_ledger_archives(
    spark: SparkSession, tables_dir: str, root: str = links.LEDGER_ROOT, n: int = 3
) -> DataFrame:
    """The ledger archives the crawler would download."""
    return links.select_recent_archives(links.extract_links(_pages(spark, tables_dir)), root, n)


def discover_latest_ledger_archives(
    spark: SparkSession, tables_dir: str, root: str = links.LEDGER_ROOT, n: int = 3
) -> DataFrame:
    """The archives of the newest quarters, ordered by the period in their names."""
    return links.select_latest_archives(links.extract_links(_pages(spark, tables_dir)), root, n)


def discover_registry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry file on its directory page, or where it is missing."""
    return links.select_registry_files(links.extract_links(_pages(spark, tables_dir)))

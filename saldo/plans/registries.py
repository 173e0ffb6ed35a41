"""Registry jobs: delivered files to records, and records to operator versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from saldo import tables
from saldo.operators.registry import REGISTRY_COLUMNS
from saldo.operators.registry_versions import VERSION_COLUMNS, delivered_states, operator_versions
from saldo.session import run_dir
from saldo.sources.registry_files import land_registry_files
from saldo.stores import add_batch, read_batches

_TYPES = {"version": IntegerType(), "valid_from": TimestampType(), "valid_to": TimestampType()}
VERSION_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType())) for c in VERSION_COLUMNS])


def ingest_registry_files(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Lands every delivered registry file as uniform records, rejected files beside them."""
    files = tables.read_table(spark, tables_dir, tables.REGISTRY_FILES)
    return land_registry_files(files, landing_dir or run_dir(spark, "registry_landing"))[0]


def merge_deliveries(store: str, records: DataFrame) -> DataFrame:
    """Merges deliveries into the operator versions stored in the folder ``store``.

    Deliveries must not be older than those merged before; merging one again changes nothing.
    """
    spark = records.sparkSession
    stored = read_batches(spark, store, VERSION_SCHEMA, latest=True).select("entity_id", "valid_from", *REGISTRY_COLUMNS)
    add_batch(operator_versions(stored.unionByName(delivered_states(records))), store)
    return read_batches(spark, store, VERSION_SCHEMA, latest=True)


def track_operator_changes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every operator's names, states, categories and tax ids over time."""
    return merge_deliveries(store_dir or run_dir(spark, "operator_versions"), ingest_registry_files(spark, tables_dir))

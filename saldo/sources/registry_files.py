"""Registry files as published: delimited text with drifting headers and encodings.

Files are read in one job, each in the task that holds its bytes. Headers are aliased per
file, so files whose key column has another name still line up.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from saldo.operators.registry import REGISTRY_COLUMNS
from saldo.sources.landing import land

# Registry headers (trimmed and upper-cased) and the canonical column each maps to.
REGISTRY_ALIASES = {
    "REGISTRO_ANS": "entity_id",
    "REGISTRO_OPERADORA": "entity_id",
    "CD_NOTA": "entity_id",
    "CNPJ": "tax_id",
    "RAZAO_SOCIAL": "legal_name",
    "NO_RAZAO_SOCIAL": "legal_name",
    "NM_RAZAO_SOCIAL": "legal_name",
    "MODALIDADE": "category",
    "UF": "state",
}

RECORD_COLUMNS = ("path", "record_no", "source", "delivered_at", "entity_id", *REGISTRY_COLUMNS)
TYPES = {"record_no": IntegerType(), "delivered_at": TimestampType()}
SCAN_SCHEMA = StructType([StructField(c, TYPES.get(c, StringType())) for c in ("kind", *RECORD_COLUMNS, "reason")])
# Tasks handle delivery times as microseconds.
TASK_SCHEMA = StructType([StructField(f.name, LongType() if f.name == "delivered_at" else f.dataType) for f in SCAN_SCHEMA])

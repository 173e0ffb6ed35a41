"""Text normalisation and repair for names and descriptions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.types import StringType
from pyspark.sql import functions as F

# UTF-8 text decoded as Latin-1 shows up as "Ã" or "Â" followed by a character from
# U+0080 to U+00BF (the second byte of the original two-byte sequence).
MOJIBAKE_PATTERN = r"[ÃÂ][\x{80}-\x{BF}]"


def _fold_name(name: str) -> str | None:
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    key = " ".join(bare.upper().split())
    return key or None


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key for legal names: compatibility decomposition, combining marks
    removed, upper-cased, white space collapsed and trimmed; null when empty.

    Spark has no Unicode normalisation function, so this is an Arrow-batched UDF.
    """
    return names.map(_fold_name, na_action="ignore")


def has_mojibake(text: Column) -> Column:
    return F.coalesce(text.rlike(MOJIBAKE_PATTERN), F.lit(False))


def repair_mojibake(text: Column) -> Column:
    """Re-encodes the text as Latin-1 and decodes the bytes as UTF-8.

    Null when a character lies outside Latin-1 or the bytes are not valid UTF-8.
    """
    latin1_only = text.rlike(r"\A[\x{00}-\x{FF}]*\z")
    raw = F.encode(text, "ISO-8859-1").cast("string")
    return F.when(latin1_only, F.try_validate_utf8(raw))

"""Resolution of hyperlinks against the page that holds them."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """Resolves ``href`` against ``base`` by RFC 3986 reference resolution (absolute,
    root-relative, relative with dot segments, query-only and fragment-only links).

    Spark has no URL join, so this is an Arrow-batched UDF over plain strings.
    """
    return pd.Series(
        [None if b is None or h is None else urljoin(b, h) for b, h in zip(base, href)],
        dtype=object,
    )

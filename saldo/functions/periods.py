"""Reporting periods from archive names.

The publisher names each quarterly archive after its period, in many spellings:
``1T2025.zip``, ``2015-3t.zip``, ``20140413_3T2013.zip``, ``2021_2_trim.zip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published rule: the year is the first "20" plus two digits anywhere in the name, the
# quarter the first digit 1-4 directly followed by "t" or "T". A date prefix therefore
# wins over the period it precedes, and "_1_trim" names carry no quarter.
YEAR_PATTERN = r"(20[0-9]{2})"
QUARTER_PATTERN = r"([1-4])[tT]"

# Lenient rule: the year must stand alone (no digit on either side) and the quarter digit
# must not follow another digit; a "-", "_" or space may separate it from the "t".
LENIENT_YEAR_PATTERN = r"(?<![0-9])(20[0-9]{2})(?![0-9])"
LENIENT_QUARTER_PATTERN = r"(?<![0-9])([1-4])[-_ ]?[tT]"


def period_texts(name: Column, lenient: bool = False) -> tuple[Column, Column]:
    """The matched year and quarter digits of an archive name, ``''`` where absent."""
    year_pattern = LENIENT_YEAR_PATTERN if lenient else YEAR_PATTERN
    quarter_pattern = LENIENT_QUARTER_PATTERN if lenient else QUARTER_PATTERN
    return F.regexp_extract(name, year_pattern, 1), F.regexp_extract(name, quarter_pattern, 1)


def period_from_texts(year: Column, quarter: Column) -> tuple[Column, Column]:
    """Integer ``(year, quarter)`` from ``period_texts``; both null unless both matched."""
    found = (year != "") & (quarter != "")
    return (F.when(found, year.cast("int")), F.when(found, quarter.cast("int")))


def archive_period(name: Column, lenient: bool = False) -> tuple[Column, Column]:
    """``(year, quarter)`` integer columns for an archive name; both null unless both match."""
    return period_from_texts(*period_texts(name, lenient))


def period_key(year: Column, quarter: Column) -> Column:
    """``year * 10 + quarter``: ordered like the periods, though not evenly spaced."""
    return year * 10 + quarter


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive quarter number, ``year * 4 + quarter - 1``, for spans and trends."""
    return year * 4 + quarter - 1

"""Whitespace handling for keys and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around keys and amounts: the Unicode White_Space characters
# (tab to carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space) plus the ASCII separators 0x1C-0x1F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_all(col: Column) -> Column:
    """Removes all surrounding white space, including tabs and Unicode spaces.

    ``trim`` without a character set only strips the ASCII space, so a tab-padded key
    would survive it; trimming by a character set avoids a regular expression per row.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def has_text(col: Column) -> Column:
    """True when the value holds at least one non-space character; null is false."""
    return F.coalesce(col.rlike(rf"(?U)[^\s\x{{1C}}-\x{{1F}}]"), F.lit(False))

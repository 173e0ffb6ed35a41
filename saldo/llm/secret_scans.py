"""Finds secrets in texts: known formats, and strings that look random.

Known formats are assignments to names such as ``password``, access keys and long
hexadecimal strings. Beyond them, candidate strings are scanned with a sliding window whose
Shannon entropy is kept up to date from character counts; a window above the limit of the
string's character class marks a secret, unless the allow-list knows the string. Everything
is DataFrame expressions over one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Runs of token characters with a digit and a letter, and long runs of letters alone.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
    r"|(?<![A-Za-z0-9])[A-Za-z]{20,}(?![A-Za-z0-9])"
)
# Letters in one case, or with capitals only where words begin, as in long words and names in
# code. The entropy of such words reaches 3.92 bits.
WORDLIKE = r"(?:[A-Z]*+[a-z]{2,}+)++[A-Z]*+|[A-Z]++"
HEX_BITS, MIXED_BITS, WORDLIKE_BITS = 3.0, 3.7, 3.95
# Identifiers that look random but give nothing away.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r".*(EXAMPLE|example|XXXX|xxxx).*",  # documentation
    r"sha(1|256|384|512)-.*",  # integrity digest
    r"[A-Za-z]++(?:[/_=-]++(?:[A-Za-z]++|[0-9]{1,4}+))++",  # words and small numbers, as in paths
)


def located(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """Spans of all matches as ``array<struct<start, kind, end>>``, in code points.

    ``keep`` tests the given group of a match. The texts between matches and the matches
    themselves alternate, so their lengths add up to the positions.
    """
    empty = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        good = piece["match"].isNotNull() if keep is None else piece["match"].isNotNull() & keep(piece["value"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any WINDOW neighbouring characters.

    Counts change by one character in and one out per step, and the sum of ``n * log2(n)``
    over them changes with those two counts only.
    """
    codes = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    steps = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(0), WINDOW), codes).alias("old"))
    weights = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 2)))

    def weight(n: Column) -> Column:
        return F.element_at(weights, n + 1)

    def step(state: Column, at: Column) -> Column:
        counts, new, old = state["counts"], at["new"], at["old"]
        more, less = F.element_at(counts, new + 1), F.element_at(counts, old + 1)
        total = state["total"] + weight(more + 1) - weight(more)
        total = F.when(old > 0, total + weight(less - 1) - weight(less)).otherwise(total)
        total = F.when(new == old, state["total"]).otherwise(total)
        changed = F.transform(counts, lambda n, i: n + (i == new).cast("int") - ((i == old) & (old > 0)).cast("int"))
        full = F.when((state["seen"] + 1 >= WINDOW), log2(WINDOW) - total / WINDOW).otherwise(0.0)
        moved = F.struct(changed.alias("counts"), total.alias("total"), F.greatest(state["best"], full).alias("best"), (state["seen"] + 1).alias("seen"))
        return F.when(new.isNull(), state).otherwise(moved)

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("seen")
    )
    return F.aggregate(steps, start, step, lambda state: state["best"])


def looks_random(string: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^(?:{pattern})$")
    limit = F.when(string.rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(string.rlike(f"^(?:{WORDLIKE})$"), WORDLIKE_BITS).otherwise(MIXED_BITS)
    return F.when(allowed, False).otherwise(highest_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as ``array<struct<start, kind, end>>`` by start, then kind.

    ``kind`` indexes KINDS. Matches of one known format are leftmost and do not overlap;
    short ones are dropped after matching. A null text counts as empty.
    """
    none = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    text = F.coalesce(text, F.lit(""))
    lower, named = F.lower(text), F.lit(False)
    for name in ASSIGN_NAMES:
        named = named | F.contains(lower, F.lit(name))
    return F.array_sort(
        F.concat(
            F.when(named, located(text, ASSIGN, "assign", lambda v: F.length(v) >= 12, group=2)).otherwise(none),
            F.when(F.contains(text, F.lit("AKIA")), located(text, ACCESS, "access")).otherwise(none),
            F.when(text.rlike(HEX), located(text, HEX, "hex")).otherwise(none),
            F.when(text.rlike(CANDIDATE), located(text, CANDIDATE, "entropy", looks_random)).otherwise(none),
        )
    )


def with_secrets(rows: DataFrame) -> DataFrame:
    """Adds ``secrets``, see ``secret_spans``, to rows of ``row`` and ``text``.

    Random-looking strings that a known format covers are left out.
    """
    rows = rows.select("row", "text", secret_spans(F.col("text")).alias("found"))

    def step(state: Column, span: Column) -> Column:
        """Spans come by start, so those known before reach over this one or end earlier."""
        known = span["kind"] < 3
        spans = F.when(known | (span["end"] > state["reach"]), F.array_append(state["spans"], span)).otherwise(state["spans"])
        reach = F.when(known, F.greatest(state["reach"], span["end"])).otherwise(state["reach"])
        return F.struct(reach.alias("reach"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("reach"), F.array().cast("array<struct<start:long,kind:int,end:long>>").alias("spans"))
    return rows.select("row", "text", F.aggregate("found", start, step, lambda state: state["spans"]).alias("secrets"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every document; other columns are ignored."""
    return with_secrets(docs.select(F.col("doc_id").alias("row"), "text")).select(F.col("row").alias("doc_id"), "secrets")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; ``n_chars``, if there, follows."""
    rows = with_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        cut = F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mask)).alias("out"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], cut).otherwise(longer)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish)).otherwise(text)
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select("row", clean.alias("clean")).select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))

"""Judges URLs by pattern rules without trying every rule on every URL.

Every rule names words that a matching URL must contain. It is indexed under the one that
is rarest among the URLs at hand; the words of a URL then fetch the few rules that can
match, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.session import materialize

TOKEN_BREAK = "[^a-z0-9]+"


class Rule(NamedTuple):
    """``pattern`` is a regular expression over host and path; every URL that it matches has
    all ``tokens`` as whole words, in lower case. Of the rules that match, the highest
    ``rank`` decides.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start as given, such as
    ``example.org/es/``. Longer ones outrank shorter ones, and all outrank plain patterns.
    """
    host, slash, path = site.partition("/")
    whole = [t for t in re.split(TOKEN_BREAK, host.lower()) if t]
    # The last word of the path may go on in the URL.
    whole += [t for t in re.split(TOKEN_BREAK, slash + path.lower())[:-1] if t]
    return Rule(site, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), verdict, 1000 + len(site))


# Signs of spam, gambling, adult and machine pages.
PATTERNS = (
    Rule("pills", r"(^|[.-])(cheap|buy|discount|online|order)-pills[./-]", ("pills",), "block", 1),
    Rule("spam host", r"^([^/]*\.)?spam-[^/]*/?", ("spam",), "block", 1),
    Rule("casino", r"(^|[./-])casino[./-]", ("casino",), "block", 1),
    Rule("porn", r"(^|[./-])porn[./-]", ("porn",), "block", 1),
    Rule("login page", r"/wp-login\.php$", ("wp", "login", "php"), "block", 1),
    Rule("shopping cart", r"/cart/(add|checkout)", ("cart",), "block", 1),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    Without a matching rule the verdict is ``allow`` and ``rule`` null. Equal addresses are
    judged once. Other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = pages.select("host", "path").distinct()
    words = F.array_distinct(F.split(F.lower(F.concat("host", "path")), TOKEN_BREAK))
    tokens = materialize(addresses.select("host", "path", F.explode(words).alias("token")).where("token != ''"))

    listed = spark.createDataFrame(list(rules), "name string, pattern string, tokens array<string>, verdict string, rank int")
    wanted = listed.select("name", "pattern", "verdict", "rank", F.explode("tokens").alias("token"))
    frequency = tokens.join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    index = wanted.join(frequency, "token", "left").groupBy("name", "pattern", "verdict", "rank").agg(rarest)

    # The rules come from a list in memory, so their index can go to every task. Addresses with
    # a common word then stay where they are.
    matching = tokens.join(F.broadcast(index), "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = matching.groupBy("host", "path").agg(F.max(F.struct("rank", "name", "verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )

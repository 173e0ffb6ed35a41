"""Expenses counted once where a filing lists accounts next to their sub-accounts.

The sum of an account contains those of its sub-accounts, whose codes start with its own.
Lines are summed per code first, so a window sees one row per code of an operator's quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.amounts import AMOUNT_TYPE, parse_amount
from saldo.functions.keys import trim_all
from saldo.session import materialize

GROUP = ("entity_id", "year", "quarter")

# Accounts of the insurers' chart: claims incurred and premium income.
CLAIMS, PREMIUMS = "41", "31"


def account(code: str) -> Column:
    """The code without surrounding white space and a ``.0`` left by spreadsheets."""
    return F.regexp_replace(trim_all(F.col(code)), r"\.0\z", "")


def is_parent(*group: str | Column) -> Column:
    """Whether another ``code`` of the group starts with this one; codes must be distinct.

    In text order such codes directly follow it. Null and empty codes are no parents.
    """
    following = F.lead("code").over(Window.partitionBy(*group).orderBy("code"))
    return F.coalesce(following.startswith(F.col("code")) & (F.col("code") != ""), F.lit(False))


def leaf_totals(expenses: DataFrame) -> DataFrame:
    """Per operator and quarter the sum of the lowest accounts, and what was left out.

    Null and zero amounts take no part. ``expenses`` needs ``account_code``.
    """
    per_code = (
        expenses.where("amount != 0")
        .groupBy(*GROUP, account("account_code").alias("code"))
        .agg(F.sum("amount").alias("sum"), F.count(F.lit(1)).alias("lines"))
        .withColumn("parent", is_parent(*GROUP))
    )
    return per_code.groupBy(*GROUP).agg(
        F.sum(F.when(~F.col("parent"), F.col("sum"))).try_cast(AMOUNT_TYPE).alias("amount"),
        F.sum(F.when(F.col("parent"), F.col("lines")).otherwise(0)).alias("parent_lines"),
        F.coalesce(F.sum(F.when(F.col("parent"), F.col("sum"))), F.lit(0)).try_cast(AMOUNT_TYPE).alias("parent_amount"),
    )


def movements(expenses: DataFrame) -> DataFrame:
    """Per operator and quarter the closing minus the opening balances of the lowest accounts.

    Lines that lack a balance are counted in ``unusable_lines``; without any other line
    ``movement`` is null. ``expenses`` needs ``account_code`` and ``opening_text``.
    """
    moved = expenses.withColumn("moved", F.col("amount") - parse_amount(F.col("opening_text")))
    per_code = (
        moved.groupBy(*GROUP, account("account_code").alias("code"))
        .agg(F.sum("moved").alias("sum"), F.count("moved").alias("lines"), F.count_if(F.col("moved").isNull()).alias("unusable"))
        .withColumn("usable", F.col("lines") > 0)
        .withColumn("parent", is_parent(*GROUP, "usable"))
    )
    return per_code.groupBy(*GROUP).agg(
        F.sum(F.when(~F.col("parent"), F.col("sum"))).try_cast(AMOUNT_TYPE).alias("movement"),
        F.sum(F.when(~F.col("parent"), F.col("lines")).otherwise(0)).alias("lines"),
        F.sum("unusable").alias("unusable_lines"),
    )


def account_balances(lines: DataFrame) -> DataFrame:
    """The balance of every account of an operator's quarter: ``(*GROUP, code, balance)``.

    Lines without an amount or an account code take no part. ``lines`` has the columns of
    the ledger next to ``GROUP``.
    """
    posted = lines.select(*GROUP, account("account_code").alias("code"), parse_amount(F.col("amount_text")).alias("amount"))
    posted = posted.where(F.col("amount").isNotNull() & (F.col("code") != ""))
    return posted.groupBy(*GROUP, "code").agg(F.sum("amount").cast("decimal(38,2)").alias("balance"))


def with_ancestors(balances: DataFrame) -> DataFrame:
    """Adds ``above``: the group's other codes that this one begins with, nearest first.

    A code is cut only to lengths that codes of its group have, so a row meets as many
    others as its chart of accounts has levels, and equal keys join them.
    """
    group = F.to_json(F.struct(*GROUP))
    rows = balances.withColumn("group", group).withColumn("lengths", F.collect_set(F.length("code")).over(Window.partitionBy("group")))
    shorter = F.filter("lengths", lambda n: n < F.length("code"))
    cuts = rows.select("group", F.col("code").alias("own"), F.explode(shorter).alias("n")).select("group", "own", F.expr("left(own, n)").alias("code"))
    found = cuts.join(rows.select("group", "code"), ["group", "code"]).groupBy("group", "own")
    found = found.agg(F.reverse(F.array_sort(F.collect_list("code"))).alias("above")).withColumnRenamed("own", "code")
    return rows.drop("lengths").join(found, ["group", "code"], "left").withColumn("above", F.coalesce("above", F.array().cast("array<string>")))


def unbalanced_parents(balances: DataFrame) -> DataFrame:
    """The deepest accounts whose balance is not the sum of their direct sub-accounts.

    An account belongs to the nearest one above it, the longest other code it begins with.
    One that fails is left out where another fails anywhere beneath it, since that may be
    the cause. ``balances`` comes from ``account_balances``.
    """
    tree = materialize(with_ancestors(balances))
    sums = tree.where(F.size("above") > 0).groupBy("group", F.col("above")[0].alias("code"))
    sums = sums.agg(F.count(F.lit(1)).alias("children"), F.sum("balance").cast("decimal(38,2)").alias("children_balance"))
    failing = materialize(tree.join(sums, ["group", "code"]).where("balance != children_balance"))
    causes = failing.select("group", F.explode("above").alias("code"))
    return failing.join(causes, ["group", "code"], "left_anti").select(
        *GROUP, F.col("code").alias("account_code"), "balance", "children", "children_balance",
        (F.col("balance") - F.col("children_balance")).cast("decimal(38,2)").alias("difference"),
    )


def claims_ratio(balances: DataFrame) -> DataFrame:
    """Claims as a percentage of premium income per operator and quarter.

    Where a filing lacks the account itself, its highest sub-accounts stand for it. The ratio
    is null without a positive premium income. ``balances`` comes from ``account_balances``.
    """
    ours = F.col("code").startswith(CLAIMS) | F.col("code").startswith(PREMIUMS)
    highest = with_ancestors(materialize(balances.where(ours))).where(F.size("above") == 0)
    sums = highest.groupBy(*GROUP).agg(
        *(F.sum(F.when(F.col("code").startswith(code), F.col("balance"))).cast("decimal(38,2)").alias(name)
          for code, name in ((CLAIMS, "claims"), (PREMIUMS, "premiums")))
    )
    ratio = F.col("claims").cast("double") / F.col("premiums").cast("double") * 100
    return sums.withColumn("ratio_pct", F.when(F.col("premiums") > 0, ratio))

"""Rule tagging: label each row with the first validation rule it fails.

A rule set is an ordered list of ``(reason, fails)`` pairs, where ``fails`` is a boolean column
expression. All rules fold into one ``CASE WHEN`` so a single projection tags every row; the clean
and rejected outputs are two filters over the tagged frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

REASON = "reject_reason"


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first failing rule, or null when the row passes all of them.

    A rule whose predicate evaluates to null is treated as passed, so predicates must spell out
    their null handling (``isNull() | ~isin(...)``).
    """
    tag = None
    for reason, fails in rules:
        cond = F.coalesce(fails, F.lit(False))
        tag = F.when(cond, F.lit(reason)) if tag is None else tag.when(cond, F.lit(reason))
    return tag if tag is not None else F.lit(None).cast("string")


def tag_rejects(df: DataFrame, rules: Sequence[Rule], column: str = REASON) -> DataFrame:
    return df.withColumn(column, first_failure(rules))


def passed(column: str = REASON) -> Column:
    return F.col(column).isNull()


def failed(column: str = REASON) -> Column:
    return F.col(column).isNotNull()


def missing_or_outside(col: str, allowed: Sequence[str]) -> Column:
    """Null or not one of ``allowed``."""
    return F.col(col).isNull() | ~F.col(col).isin(*allowed)

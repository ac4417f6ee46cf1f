"""Deduplication operators: retry copies, first of exact copies, last per key, newest version.

"Last" and "first" always refer to file order, the position (``file_id``, ``line_no``) of a
landing line. Top-1 per key is written as ``row_number() == 1`` over a window so that Spark plans a
``WindowGroupLimit`` on both sides of the shuffle: a hot key (all null ids, a house account) is cut
down to one row per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("file_id", "line_no")


def distinct_lines(df: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """Count load-retry copies once: one row per landing position.

    Retry copies repeat a whole line, so keeping any one of them is exact. The aggregate runs with
    map-side partial deduplication.
    """
    return df.dropDuplicates(list(position))


def _top1(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    rank = "__rank"
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) == 1).drop(rank)


def keep_last(df: DataFrame, keys: Sequence[Column | str],
              position: Sequence[str] = POSITION) -> DataFrame:
    """One row per key: the last line in file order."""
    return _top1(df, keys, [F.col(c).desc() for c in position])


def keep_first(df: DataFrame, keys: Sequence[Column | str],
               position: Sequence[str] = POSITION) -> DataFrame:
    """One row per key: the first line in file order."""
    return _top1(df, keys, [F.col(c).asc() for c in position])


def keep_newest_version(df: DataFrame, key: str | Sequence[str], version: str,
                        position: Sequence[str] = POSITION) -> DataFrame:
    """One row per key value (all null keys form one group): the greatest ``version``.

    A null version ranks below every value; equal versions go to the later line in file order.
    """
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc() for c in position]
    return _top1(df, [key] if isinstance(key, str) else key, order)
